"""Distinct counts from stored summaries against exact ones."""

import datetime as dt

from pyspark.sql import functions as F

from ordertide.operators.sketches import distinct_summaries, estimated_distinct, rolling_distinct
from ordertide.plans.customers import PERIODS, active_customers


def test_slices_and_periods_merge(spark):
    """Made-up visits: 20,000 customers, who come back in other regions and months."""
    rows = spark.range(60_000).select(
        (F.col("id") * 7919 % 20_000).alias("customer"), (F.col("id") % 3).alias("region"), (F.col("id") % 5).alias("month")
    )
    stored = distinct_summaries(rows, ["region", "month"], "customer")
    for by in ((), ("region",), ("month",)):
        exact = {tuple(r[:-1]): r[-1] for r in rows.groupBy(*by).agg(F.count_distinct("customer")).collect()}
        found = {tuple(r[:-1]): r[-1] for r in estimated_distinct(stored, by).collect()}
        assert found.keys() == exact.keys() and all(abs(found[k] / exact[k] - 1) < 0.03 for k in exact)


def test_quiet_days_are_listed(spark):
    day = dt.date(2025, 1, 1)
    rows = spark.createDataFrame([(day, 1), (day, 2), (day + dt.timedelta(9), 2)], "day date, customer long")
    found = rolling_distinct(distinct_summaries(rows, ["day"], "customer"), "day", {"one": 1, "week": 7}).orderBy("day").collect()
    assert [(r.one, r.week) for r in found] == [(2, 2)] + [(0, 2)] * 6 + [(0, 0)] * 2 + [(1, 1)]
    assert rolling_distinct(distinct_summaries(rows.limit(0), ["day"], "customer"), "day", {"one": 1}).count() == 0


def test_active_customers_are_close(spark, tables_dir):
    seen = {}
    for r in spark.read.parquet(f"{tables_dir}/source_orders.parquet").where("order_id is not null").collect():
        seen.setdefault(r.created_at.astimezone(dt.timezone.utc).date() if r.created_at.tzinfo else r.created_at.date(), set()).add(r.customer_id)
    found = {r.activity_date: r for r in active_customers(spark, tables_dir).collect()}
    days = [min(seen) + dt.timedelta(i) for i in range((max(seen) - min(seen)).days + 1)]
    assert sorted(found) == days
    for day in days:
        for name, n in PERIODS.items():
            exact = len(set().union(*[seen.get(day - dt.timedelta(i), set()) for i in range(n)]))
            assert abs(found[day][name] - exact) <= 0.08 * exact
