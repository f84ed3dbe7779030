"""Landed-line parsing: records, malformed lines and file audit (lines made up for the tests)."""

import datetime as dt

from ordertide.plans import warehouse
from ordertide.sources.landing import malformed_lines, raw_records

LINES = "line_id bigint, source_file string, line_no int, arrived_at timestamp, line string"
TEXTS = ['{"order_id": "a", "amount": 1}', '{"order_id": "b", "amount"', '[{"order_id": "c"}, {"order_id": "d"}]',
         "", "   ", '{"a": 1, "a": 2}', '{"order_id": "e"} junk', "[]", "7", "null"]


def lines(spark):
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, "f1", i, at, t) for i, t in enumerate(TEXTS)], LINES)


def test_records_and_rejects(spark):
    recs = raw_records(lines(spark), keep=("line_no",)).collect()
    assert sorted((r.line_no, r.position) for r in recs) == [(0, 0), (2, 0), (2, 1), (8, 0), (9, 0)]
    bad = {r.line_no: r.reason for r in malformed_lines(lines(spark)).collect()}
    assert bad == {1: "malformed", 3: "empty", 4: "empty", 5: "malformed", 6: "malformed"}


def test_staging_keeps_every_record(spark):
    staged = warehouse.staged_sales(warehouse.raw_variant_load(lines(spark))).collect()
    assert len(staged) == 5
    assert sorted(r.order_id for r in staged if r.order_id) == ["a", "c", "d"]


def test_file_audit(spark):
    r = warehouse.landing_file_audit(lines(spark)).first()
    assert (r.lines, r.records, r.rejected_lines, r.valid_records) == (10, 5, 5, 1)


def test_load_landed_files_once(spark, scratch_dir):
    for _ in range(2):
        raw = warehouse.load_landed_files(spark, lines(spark), scratch_dir)
    assert raw.count() == 5
    assert warehouse.quarantine_table(spark, scratch_dir).count() == 5


def test_resent_records_audit_matches_brute_force(spark):
    import json as _json

    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, "f1", 1, at, '{"order_id": "a", "amount": 1}'),
        (2, "f1", 2, at, '{"order_id": "a", "amount": 1}'),
        (3, "f2", 1, at + dt.timedelta(hours=1), '{"amount": 1, "order_id": "a"}'),
        (4, "f2", 2, at + dt.timedelta(hours=1), '[{"order_id": "b"}, {"order_id": "a", "amount": 1}]'),
        (5, "f3", 1, at + dt.timedelta(hours=2), '{"order_id": "b"}'),
        (6, "f3", 2, at + dt.timedelta(hours=2), 'broken'),
    ]
    got = {r.source_file: (r.records, r.resent_records)
           for r in warehouse.resent_records_audit(spark.createDataFrame(rows, LINES)).collect()}
    first_file, want = {}, {}
    for _, f, _, _, line in rows:
        try:
            v = _json.loads(line)
        except ValueError:
            continue
        for rec in (v if isinstance(v, list) else [v]):
            key = _json.dumps(rec, sort_keys=True)
            first_file.setdefault(key, f)
            n, resent = want.get(f, (0, 0))
            want[f] = (n + 1, resent + (first_file[key] != f))
    assert got == want


def test_every_line_is_a_record_or_a_reject(spark, scratch_dir, capsys):
    landed = warehouse.landed_rows(lines(spark))
    covered = {r.line_no for r in landed.collect()}
    assert covered == set(range(len(TEXTS))) - {7}  # line 7 holds an empty array: neither
    capsys.readouterr()
    landed.explain()
    plan = capsys.readouterr().out
    assert plan.count("Generate") == 1
