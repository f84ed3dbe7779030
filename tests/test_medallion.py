"""Silver semantics against a brute-force model on small landed files built here.

All records are made up for the tests.
"""

import datetime as dt
import json
import os
import random

import pytest

from ordertide.operators.quality import QualityGateError
from ordertide.plans import medallion

UTC = dt.timezone.utc
LINES = "line_id bigint, source_file string, line_no int, arrived_at timestamp, line string"


def build_lines(seed=7, files=12):
    rnd = random.Random(seed)
    rows, line_id = [], 0
    base = dt.datetime(2025, 1, 1, tzinfo=UTC)
    for f in range(files):
        arrived = base + dt.timedelta(days=f, hours=rnd.randint(0, 3))
        name = f"s3a://drop/sales_{f:03d}.json"
        for n in range(1, rnd.randint(3, 9)):
            kind = rnd.random()
            ev = arrived - dt.timedelta(days=rnd.choice([0, 0, 0, 1, 2, 5]), minutes=rnd.randint(0, 300))
            rec = {"order_id": f"SO-{rnd.randint(1, 12):02d}", "customer_email": " A@B.com ",
                   "amount": rnd.choice([10, "12.50", " 3 ", "bad", None, -4]),
                   "timestamp": rnd.choice([ev.strftime("%Y-%m-%dT%H:%M:%SZ"), ev.strftime("%Y-%m-%d %H:%M:%S"), "n/a"])}
            if kind < 0.1:
                line = ""
            elif kind < 0.15:
                line = json.dumps(rec)[:20]
            elif kind < 0.25:
                line = json.dumps([rec, 5, dict(rec, order_id="SO-99")])
            else:
                line = json.dumps(rec)
            line_id += 1
            rows.append((line_id, name, n, arrived, line))
    return rows


def parse_ts(text):
    if text is None:
        return None
    for fmt in ("%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%d %H:%M:%S"):
        try:
            return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)
        except ValueError:
            pass
    return None


def brute_force_silver(rows, late=None):
    records = []
    for _, name, line_no, arrived, line in rows:
        try:
            value = json.loads(line)
        except ValueError:
            continue
        elems = value if isinstance(value, list) else [value]
        for pos, rec in enumerate(elems):
            if isinstance(rec, dict):
                records.append((arrived, name, line_no, pos if isinstance(value, list) else 0, rec))
    records.sort(key=lambda r: r[:4])
    files = sorted({(r[0], r[1]) for r in records})
    seen_max, out, taken = None, {}, set()
    for f in files:
        batch = [r for r in records if (r[0], r[1]) == f]
        bound = seen_max - dt.timedelta(days=1) if seen_max else None
        batch_max = seen_max
        for arrived, name, line_no, pos, rec in batch:
            oid = rec.get("order_id")
            amt = rec.get("amount")
            try:
                amount = float(str(amt).strip()) if amt is not None else None
            except ValueError:
                amount = None
            if oid is None or amount is None:
                continue
            ev = parse_ts(rec.get("timestamp"))
            if ev is not None:
                batch_max = ev if batch_max is None else max(batch_max, ev)
            if ev is not None and bound is not None and ev < bound:
                if late is not None:
                    late.add((name, line_no, pos, oid, ev, bound))
                continue
            if oid in taken:
                continue
            taken.add(oid)
            out[oid] = (amount, ev, name)
        seen_max = batch_max
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_silver_matches_brute_force(spark, seed):
    rows = build_lines(seed)
    lines = spark.createDataFrame(rows, LINES)
    silver = medallion.silver_from_bronze(medallion.bronze_records(lines, dt.datetime(2025, 4, 1, tzinfo=UTC)))
    got = {r.order_id: (r.amount, r.event_ts.replace(tzinfo=UTC) if r.event_ts else None, r.source_file)
           for r in silver.collect()}
    assert got == brute_force_silver(rows)
    assert {r.customer_email for r in silver.collect()} == {"a@b.com"}


def test_gate_blocks_gold_and_filtered_run_publishes(spark, scratch_dir):
    rows = build_lines(5)
    lines = spark.createDataFrame(rows, LINES)
    root = os.path.join(scratch_dir, "m")
    with pytest.raises(QualityGateError) as err:
        medallion.run_medallion_batch(spark, lines, root, dt.datetime(2025, 4, 1, tzinfo=UTC))
    assert err.value.check in {"null_event_dates", "negative_amounts"}
    assert medallion.read_gold(spark, f"{root}/gold").count() == 0
    run = medallion.run_medallion_batch(spark, lines, os.path.join(scratch_dir, "f"),
                                        dt.datetime(2025, 4, 1, tzinfo=UTC), filtered=True)
    gold = spark.read.parquet(run.gold_path)
    assert gold.count() > 0 and gold.where("event_date is null").count() == 0


def test_compaction_and_clustering(spark, scratch_dir, tables_dir):
    silver = medallion.silver_orders_query(spark, tables_dir)
    from ordertide.sources.tables import cluster_table, compact_table

    compact_table(silver, f"{scratch_dir}/c", 3)
    files = [f for f in os.listdir(f"{scratch_dir}/c") if f.endswith(".parquet")]
    assert 1 <= len(files) <= 3
    assert sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/c").collect()), key=str) == sorted(
        map(tuple, silver.collect()), key=str)
    cluster_table(silver, f"{scratch_dir}/k", "order_id", 4)
    ranges = []
    for f in sorted(os.listdir(f"{scratch_dir}/k")):
        if f.endswith(".parquet"):
            keys = [r.order_id for r in spark.read.parquet(f"{scratch_dir}/k/{f}").collect()]
            assert keys == sorted(keys)
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_schema_store_only_widens(spark, scratch_dir):
    rows = [(1, "s3a://d/a.json", 1, dt.datetime(2025, 1, 1, tzinfo=UTC), '{"order_id": "1", "amount": 1}'),
            (2, "s3a://d/b.json", 1, dt.datetime(2025, 2, 1, tzinfo=UTC), '{"order_id": "2", "region": "x"}')]
    lines = spark.createDataFrame(rows, LINES)
    store = f"{scratch_dir}/schema"
    first = medallion.evolve_stored_schema(spark, store, medallion.landing_schema_fields(lines, dt.datetime(2025, 1, 15, tzinfo=UTC)))
    second = medallion.evolve_stored_schema(spark, store, medallion.landing_schema_fields(lines, dt.datetime(2025, 3, 1, tzinfo=UTC)))
    assert first.fieldNames() == ["amount", "order_id"]
    assert second.fieldNames() == ["amount", "order_id", "region"]


def test_lateness_profile_buckets(spark):
    arrived = dt.datetime(2025, 1, 10, 12, tzinfo=UTC)
    stamps = ["2025-01-10T11:00:00Z", "2025-01-09T11:00:00Z", "2025-01-07T12:00:00Z", "2025-01-01T00:00:00Z",
              "2025-01-11T00:00:00Z", "n/a", "2025-01-03T12:00:00Z"]
    rows = [(i, "s3a://d/a.json", i, arrived, json.dumps({"order_id": str(i), "amount": 1, "timestamp": s}))
            for i, s in enumerate(stamps)]
    rows.append((99, "s3a://d/a.json", 99, arrived, json.dumps({"order_id": None, "amount": 1, "timestamp": stamps[0]})))
    lines = spark.createDataFrame(rows, LINES)
    got = {r.delay_bucket: r.records for r in medallion.lateness_profile(medallion.bronze_records(lines, arrived)).collect()}
    assert got == {"same day": 1, "1 day": 1, "2-3 days": 1, "8+ days": 1, "ahead": 1, "no event time": 1, "4-7 days": 1}


@pytest.mark.parametrize("seed", [4, 5])
def test_late_rows_match_brute_force(spark, seed):
    rows = build_lines(seed, files=15)
    lines = spark.createDataFrame(rows, LINES)
    late = set()
    brute_force_silver(rows, late)
    got = {(r.source_file, r.line_no, r.position, r.order_id, r.event_ts.replace(tzinfo=UTC),
            r.bound.replace(tzinfo=UTC))
           for r in medallion.late_rows(medallion.bronze_records(lines, dt.datetime(2025, 4, 1, tzinfo=UTC))).collect()}
    assert got == late and len(late) > 0


def test_field_names_are_reduced_before_any_sort(spark):
    """A sort over every field of every record would grow with the files that one task reads."""
    lines = spark.createDataFrame([(1, "s3a://drop/a.json", 1, dt.datetime(2025, 1, 1, tzinfo=UTC), '{"order_id": "a"}')], LINES)
    fields = medallion.landing_schema_fields(lines, dt.datetime(2025, 2, 1, tzinfo=UTC))
    plan = fields._jdf.queryExecution().sparkPlan().toString().splitlines()
    first = [line for line in plan if "Aggregate" in line or "Sort " in line][-1]  # the scan is last
    assert "HashAggregate" in first
    assert [tuple(r) for r in fields.collect()] == [("order_id", "string", "s3a://drop/a.json")]
