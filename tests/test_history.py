"""Order history: loads at once, day by day and repeated (all versions made up)."""

import datetime as dt
import random
from decimal import Decimal
from itertools import groupby

from pyspark.sql import functions as F

from ordertide.plans.history import OrderHistory, order_history_load, state_changes
from ordertide.sources.tables import committed_versions

SCHEMA = "version_id long, order_id long, customer_id long, amount decimal(18,2), status string, updated_at timestamp"
START = dt.datetime(2025, 1, 1)


def by_hand(rows):
    states = []
    valid = [r for r in rows if r[1] is not None and r[3] is not None and r[3] >= 0]
    for order_id, versions in groupby(sorted(valid, key=lambda r: (r[1], r[5], r[0])), key=lambda r: r[1]):
        last = {r[5]: r for r in versions}
        own = []
        for r in last.values():
            state = (r[2], r[3], None if r[4] is None else r[4].strip().upper())
            if not own or own[-1][0] != state:
                own.append((state, r[5]))
        ends = [start for _, start in own[1:]] + [None]
        states += [(order_id, *state, start, end, end is None) for (state, start), end in zip(own, ends)]
    return sorted(states, key=str)


def stored(history):
    return sorted(map(tuple, history.states().collect()), key=str)


def test_any_split_into_loads_gives_the_same_history(spark, scratch_dir):
    random.seed(9)
    row = lambda i: (
        i, random.choice([None, *range(40)]), random.choice([1, 2]), random.choice([None, Decimal("-1.00"), Decimal("5.00"), Decimal("7.50")]),
        random.choice([None, "paid", " PAID\t", "shipped"]), START + dt.timedelta(hours=random.randint(0, 9 * 24)),
    )
    rows = [row(i) for i in range(600)]
    days = lambda *numbers: [r for r in rows if (r[5] - START).days in numbers]
    plans = {"once": [rows], "daily": [days(d) for d in range(10)], "repeated": [days(0, 1), days(1), days(2, 3, 4), days(4), [], days(*range(5, 10)), rows]}
    for name, loads in plans.items():
        history = OrderHistory(spark, f"{scratch_dir}/{name}", buckets=3)
        for part in loads:
            history.load(spark.createDataFrame(part, SCHEMA))
        assert stored(history) == by_hand(rows), name
    noon = START + dt.timedelta(days=4, hours=12)
    assert sorted(map(tuple, history.as_of(noon).collect()), key=str) == [
        s for s in by_hand(rows) if s[4] <= noon and (s[5] is None or s[5] > noon)
    ]


def test_loads_leave_open_states_in_their_buckets(spark, scratch_dir):
    history = OrderHistory(spark, scratch_dir, buckets=4)
    rows = [(i, i % 50, 1, Decimal(i), "paid", START + dt.timedelta(hours=i)) for i in range(200)]
    history.load(spark.createDataFrame(rows, SCHEMA))
    held = history.store.read(f"{[*committed_versions(spark, scratch_dir).values()][-1]}/open")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = state_changes(spark.createDataFrame(rows, SCHEMA), held)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan = plan[: plan.index("FileScan")].splitlines()[-3:]
    assert "Bucketed: true" in plan and "SelectedBucketsCount: 4 out of 4" in plan and not any("Exchange" in line for line in scan)


def test_history_of_the_tables(spark, tables_dir):
    versions = spark.read.parquet(f"{tables_dir}/source_orders.parquet")
    rows = [tuple(r) for r in versions.select(*[F.col(c.split()[0]) for c in SCHEMA.split(", ")]).collect()]
    assert sorted(map(tuple, order_history_load(spark, tables_dir).collect()), key=str) == by_hand(rows)
