"""Warehouse replay and reconciliation on small landed lines built here (records made up)."""

import datetime as dt
from decimal import Decimal

from ordertide.plans import warehouse

UTC = dt.timezone.utc
LINES = "line_id bigint, source_file string, line_no int, arrived_at timestamp, line string"
TARGET = ("order_id string, customer_email string, amount decimal(18,2), event_ts timestamp_ntz, event_date date, "
          "source_file string, created_at timestamp_ntz, updated_at timestamp_ntz")
OLD = dt.datetime(2024, 12, 1)


def test_daily_replay_matches_closed_form(spark, scratch_dir):
    def at(d, h):
        return dt.datetime(2025, 1, d, h, tzinfo=UTC)

    rows = [
        (1, "s3a://d/1.json", 1, at(1, 9), '{"order_id": "a", "amount": 1, "timestamp": "2025-01-01 08:00:00"}'),
        (2, "s3a://d/1.json", 2, at(1, 9), '{"order_id": "b", "amount": -1, "timestamp": "2025-01-01 08:00:00"}'),
        (3, "s3a://d/2.json", 1, at(2, 9), '{"order_id": "a", "amount": 2, "timestamp": "2025-01-02 08:00:00"}'),
        (4, "s3a://d/2.json", 2, at(2, 9), '{"order_id": "b", "amount": 3, "timestamp": "2025-01-02T08:00:00Z"}'),
        (5, "s3a://d/3.json", 1, at(3, 9), '{"order_id": "t", "amount": "4.5"}'),
        (6, "s3a://d/3.json", 2, at(3, 9), 'not json'),
    ]
    lines = spark.createDataFrame(rows, LINES)
    target = spark.createDataFrame([
        ("t", "t@x", Decimal("9.00"), None, None, "f0", OLD, OLD),
        ("u", "u@x", Decimal("1.00"), None, None, "f0", OLD, OLD),
        (None, "n@x", Decimal("1.00"), None, None, "f0", OLD, OLD),
    ], TARGET)
    out = warehouse.run_daily_catch_up(spark, lines, target, scratch_dir, dt.date(2025, 1, 1), dt.date(2025, 1, 3))
    got = {r.order_id: r for r in spark.read.parquet(out).collect()}
    def now(d):
        return dt.datetime(2025, 1, d + 1)

    assert set(got) == {"a", "b", "t", "u", None}
    assert float(got["a"].amount) == 2.0 and got["a"].created_at == now(1) and got["a"].updated_at == now(3)
    assert float(got["b"].amount) == 3.0 and got["b"].created_at == now(2)
    assert float(got["t"].amount) == 4.5 and got["t"].created_at == OLD and got["t"].updated_at == now(3)
    assert got["t"].event_ts is None
    assert got["u"].updated_at == OLD and got[None].updated_at == OLD
    raw = spark.read.parquet(f"{scratch_dir}/raw")
    assert raw.count() == 5


def test_reconcile_layers_shares_null_dates(spark):
    staged = spark.createDataFrame([(dt.date(2025, 1, 1),), (None,), (None,)], "event_date date")
    curated = spark.createDataFrame([(None,), (dt.date(2025, 1, 2),)], "event_date date")
    rows = {r.event_date: r for r in warehouse.reconcile_layers(staged, curated).collect()}
    assert (rows[None].staged_rows, rows[None].curated_rows, rows[None].difference) == (2, 1, 1)
    assert rows[dt.date(2025, 1, 2)].difference == -1


def test_refresh_rerun_loads_files_once(spark, scratch_dir):
    rows = [(1, "s3a://d/1.json", 1, dt.datetime(2025, 1, 1, 9, tzinfo=UTC),
             '{"order_id": "a", "amount": 1, "timestamp": "2025-01-01 08:00:00"}'),
            (2, "s3a://d/1.json", 2, dt.datetime(2025, 1, 1, 9, tzinfo=UTC), "{broken")]
    lines = spark.createDataFrame(rows, LINES)
    target = spark.createDataFrame([], TARGET)
    first = warehouse.run_warehouse_refresh(spark, lines, target, scratch_dir, dt.datetime(2025, 1, 2),
                                            dt.date(2025, 1, 1))
    again = warehouse.run_warehouse_refresh(spark, lines, spark.read.parquet(first.curated_path), scratch_dir,
                                            dt.datetime(2025, 1, 3), dt.date(2025, 1, 1))
    assert warehouse.raw_table(spark, scratch_dir).count() == 1
    assert warehouse.quarantine_table(spark, scratch_dir).count() == 1
    row = spark.read.parquet(again.curated_path).first()
    assert row.created_at == dt.datetime(2025, 1, 2) and row.updated_at == dt.datetime(2025, 1, 3)
    assert [c[0] for c in again.checks] == ["daily_rows", "null_keys", "duplicate_keys", "invalid_amounts"]


def test_refreshes_stage_new_files_only(spark, scratch_dir):
    """The second refresh must not need the first one's records: its latest rows are carried on."""
    target = spark.createDataFrame([], TARGET)
    line = lambda i, order, amount: (i, f"s3a://d/{i}.json", 1, dt.datetime(2025, 1, i, 9, tzinfo=UTC), f'{{"order_id": "{order}", "amount": {amount}}}')
    files = [line(1, "a", 1), line(2, "b", 2), line(3, "a", 3), line(4, "c", 4)]
    staged = []
    original = warehouse.staged_sales
    warehouse.staged_sales = lambda raw, *args: staged.append(raw.count()) or original(raw, *args)
    try:
        for n in (2, 2, 4):
            lines = spark.createDataFrame(files[:n], LINES)
            result = warehouse.run_warehouse_refresh(spark, lines, target, scratch_dir, dt.datetime(2025, 2, 1), dt.date(2025, 1, 1), raise_on_failure=False)
            target = spark.read.parquet(result.curated_path)
    finally:
        warehouse.staged_sales = original
    assert staged == [2, 2]
    assert {r.order_id: float(r.amount) for r in target.collect()} == {"a": 3.0, "b": 2.0, "c": 4.0}


def test_replay_resumes(spark, scratch_dir):
    def at(d):
        return dt.datetime(2025, 1, d, 9, tzinfo=UTC)

    rows = [(d, f"s3a://d/{d}.json", 1, at(d), '{"order_id": "k%d", "amount": %d}' % (d, d)) for d in (1, 2, 3)]
    lines = spark.createDataFrame(rows, LINES)
    target = spark.createDataFrame([], TARGET)
    warehouse.run_daily_catch_up(spark, lines, target, scratch_dir, dt.date(2025, 1, 1), dt.date(2025, 1, 2))
    out = warehouse.run_daily_catch_up(spark, lines, target, scratch_dir, dt.date(2025, 1, 1), dt.date(2025, 1, 3))
    got = {r.order_id: r for r in spark.read.parquet(out).collect()}
    assert set(got) == {"k1", "k2", "k3"}
    assert got["k1"].created_at == dt.datetime(2025, 1, 2) and got["k3"].created_at == dt.datetime(2025, 1, 4)
    assert all(r.updated_at == dt.datetime(2025, 1, 4) for r in got.values())
    assert spark.read.parquet(f"{scratch_dir}/raw").count() == 3


def test_replay_runs_read_and_write_their_own_day_only(spark, scratch_dir):
    at = lambda d: dt.datetime(2025, 1, d, 9, tzinfo=UTC)
    rows = [(d, f"s3a://d/{d}.json", 1, at(d), '{"order_id": "k%d", "amount": %d}' % (d, d)) for d in (1, 2, 3)]
    target = spark.createDataFrame([("u", "u@x", Decimal("1.00"), None, None, "f0", OLD, OLD)], TARGET)
    out = warehouse.run_daily_catch_up(spark, spark.createDataFrame(rows, LINES), target, scratch_dir, dt.date(2025, 1, 1), dt.date(2025, 1, 4))
    assert {r.order_id: r.updated_at for r in spark.read.parquet(out).collect()} == {"u": OLD, **{f"k{d}": dt.datetime(2025, 1, 5) for d in (1, 2, 3)}}
    raw = spark.read.parquet(f"{scratch_dir}/raw")
    assert {(r.run_day.day, r["count"]) for r in raw.groupBy("run_day").count().collect()} == {(1, 1), (2, 1), (3, 1)}
    stored = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(f"{scratch_dir}/curated_sales/*/rows")
    assert stored.count() == 4  # the target's row and one a run


def test_failed_checks_are_reported_after_the_commit(spark, scratch_dir):
    from ordertide.operators.quality import QualityGateError

    rows = [(1, "s3a://d/1.json", 1, dt.datetime(2025, 1, 1, 9, tzinfo=UTC),
             '{"order_id": "a", "amount": 1, "timestamp": "2025-01-01 08:00:00"}')]
    lines = spark.createDataFrame(rows, LINES)
    target = spark.createDataFrame([(None, "n@x", Decimal("1.00"), None, None, "f0", OLD, OLD)], TARGET)
    result = warehouse.run_warehouse_refresh(spark, lines, target, f"{scratch_dir}/r", dt.datetime(2025, 1, 2),
                                             dt.date(2025, 1, 1), raise_on_failure=False)
    assert result.checks == [("daily_rows", 1, True), ("null_keys", 1, False), ("duplicate_keys", 0, True),
                             ("invalid_amounts", 0, True)]
    assert result.failure.check == "null_keys"
    assert spark.read.parquet(result.curated_path).count() == 2
    try:
        warehouse.run_warehouse_refresh(spark, lines, target, f"{scratch_dir}/s", dt.datetime(2025, 1, 2),
                                        dt.date(2025, 1, 1))
        raised = None
    except QualityGateError as err:
        raised = err
    assert raised is not None and raised.check == "null_keys"


def test_load_gate_on_empty_table_fails_only_freshness(spark):
    rows = warehouse.warehouse_load_gate(spark.createDataFrame([], TARGET), dt.date(2025, 1, 1)).collect()
    assert [(r.check, r.observed, r.passed) for r in rows] == [
        ("daily_rows", 0, False), ("null_keys", 0, True), ("duplicate_keys", 0, True), ("invalid_amounts", 0, True)]


def test_suspect_amounts_exceed_the_daily_median(spark):
    day = dt.date(2025, 1, 1)
    rows = [("a", day, 10.0), ("b", day, 20.0), ("c", day, 20000.5)]
    rows += [("d", None, 1.0), ("e", None, 1.0), ("f", None, 1000.0), ("g", None, 1000.5), ("h", None, 1.0)]
    schema = "order_id string, event_date date, amount double, source_file string"
    latest = spark.createDataFrame([(*r, "file") for r in rows], schema)
    found = {(r.order_id, r.event_date, r.daily_median) for r in warehouse.suspect_amounts(latest).collect()}
    assert found == {("c", day, 20.0), ("g", None, 1.0)}
