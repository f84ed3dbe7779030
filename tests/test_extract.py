"""Incremental extract marks, gate and JDBC pushdown on small source rows made up for the tests."""

import datetime as dt
import os

import pytest

from ordertide.plans import extract
from ordertide.sources.jdbc import read_jdbc_incremental

UTC = dt.timezone.utc
SCHEMA = "order_id bigint, customer_id bigint, amount decimal(18,2), status string, created_at timestamp, updated_at timestamp"
MARK = dt.datetime(2025, 1, 10, tzinfo=UTC)


def t(day, hour=0):
    return dt.datetime(2025, 1, day, hour, tzinfo=UTC)


def source(spark, rows):
    from decimal import Decimal

    return spark.createDataFrame([(o, 1, Decimal(a) if a is not None else None, s, c, u) for o, a, s, c, u in rows], SCHEMA)


def test_marks_and_run(spark, scratch_dir):
    src = source(spark, [
        (1, "5.00", " paid ", t(1), t(9)),
        (2, "6.00", "paid", t(1), t(10)),
        (3, "7.00", " Shipped", t(1), t(11)),
        (3, "8.00", "delivered ", t(1), t(12)),
        (4, "-1.00", "paid", t(1), t(13)),
        (None, "1.00", "paid", t(1), t(11)),
    ])
    run = extract.run_incremental_extract(src, f"{scratch_dir}/out", MARK, t(20))
    assert run.rows_written == 1 and run.output_mark == t(12)
    row = extract.read_curated_orders(spark, f"{scratch_dir}/out").first()
    assert (row.order_id, row.amount, row.status, row.event_date) == (3, 8.0, "DELIVERED", dt.date(2025, 1, 12))
    assert sorted(os.listdir(f"{scratch_dir}/out"))[-1] == "event_date=2025-01-12"
    empty = extract.run_incremental_extract(src, f"{scratch_dir}/out", t(30), t(31))
    assert empty.rows_written == 0 and empty.output_mark == t(30)


def test_gate_blocks_write(spark, scratch_dir):
    from ordertide.operators.quality import QualityGateError, enforce

    src = source(spark, [(1, "5.00", "paid", t(1), t(11)), (1, "6.00", "paid", t(1), t(11))])
    batch = extract.clean_source_orders(extract.extract_after_mark(src, MARK), t(20))
    with pytest.raises(QualityGateError) as err:
        enforce(extract.extract_quality_gate(batch))
    assert err.value.check == "duplicate_orders"


def test_catch_up_carries_mark(spark, scratch_dir):
    src = source(spark, [(1, "5.00", "paid", t(1), t(1, 5)), (1, "6.00", "paid", t(1), t(2, 5)),
                         (2, "1.00", "paid", t(2), t(2, 6)), (2, "-1.00", "paid", t(2), t(3, 1))])
    done = extract.run_catch_up(spark, src, f"{scratch_dir}/o", f"{scratch_dir}/c", "job",
                                dt.datetime(2024, 12, 31, tzinfo=UTC), [t(2), t(3), t(4)])
    assert [r.rows_written for r in done.runs] == [1, 2, 0]
    marks = extract.current_marks(spark, f"{scratch_dir}/c", "job", dt.datetime(2024, 12, 31, tzinfo=UTC)).first()
    assert marks.runs == 3 and marks.current_mark.replace(tzinfo=UTC) == t(2, 6)


def test_jdbc_filter_is_pushed(spark, capsys):
    url = "jdbc:derby:memory:ordertide_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = source(spark, [(1, "5.00", "paid", t(1), t(9)), (2, "6.00", "paid", t(1), t(11))])
    (rows.write.format("jdbc").option("url", url).option("dbtable", "ORDERS_SRC")
     .option("driver", props["driver"]).option("createTableColumnTypes", "STATUS VARCHAR(32)").mode("overwrite").save())
    df = read_jdbc_incremental(spark, url, "ORDERS_SRC", ["ORDER_ID", "UPDATED_AT"], "UPDATED_AT", MARK, props)
    assert [r.ORDER_ID for r in df.collect()] == [2]
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    assert "GreaterThan(updated_at,2025-01-10" in plan


def test_catch_up_resumes_after_interruption(spark, scratch_dir):
    src = source(spark, [(1, "5.00", "paid", t(1), t(1, 5)), (2, "6.00", "paid", t(2), t(2, 5)),
                         (3, "7.00", "paid", t(3), t(3, 5))])
    start = dt.datetime(2024, 12, 31, tzinfo=UTC)
    first = extract.run_catch_up(spark, src, f"{scratch_dir}/o", f"{scratch_dir}/c", "job", start, [t(2), t(3)])
    rest = extract.run_catch_up(spark, src, f"{scratch_dir}/o", f"{scratch_dir}/c", "job", start, [t(2), t(3), t(4)])
    assert [r.rows_written for r in first.runs] == [1, 1]
    assert [r.rows_written for r in rest.runs] == [1] and rest.runs[0].input_mark == t(2, 5)
    assert sorted(r.order_id for r in extract.read_curated_orders(spark, f"{scratch_dir}/o").collect()) == [1, 2, 3]


def test_catch_up_reads_the_source_once_and_equals_single_runs(spark, scratch_dir):
    from decimal import Decimal

    late = dt.timedelta(microseconds=1)
    versions = [
        (1, "5.00", " paid ", t(1), t(2)), (1, "5.00", " paid ", t(1), t(2)), (1, "6.00", "shipped", t(1), t(2) + late),
        (2, "1.00", None, t(1), t(3) - late), (2, None, "paid", t(1), t(3) - late), (None, "3.00", "paid", t(1), t(3)),
        (3, "-1.00", "paid", t(1), t(3)), (4, "2.00", "paid", t(1), t(6, 12)), (5, "2.00", "paid", t(1), None),
        (6, "2.00", "paid", t(1), t(1)), (7, "2.00", "paid", t(1), t(20)),
    ]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = [(o, 1, Decimal(a) if a else None, s, c, u) for o, a, s, c, u in versions]
    src = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), SCHEMA)
    start, times = t(1), [t(d) for d in range(2, 9)]
    done = extract.run_catch_up(spark, src, f"{scratch_dir}/o", f"{scratch_dir}/c", "job", start, times)
    assert read.value == len(versions)

    mark, want = start, []
    for at in times:
        run = extract.run_incremental_extract(src.where(src.updated_at <= at), f"{scratch_dir}/single", mark, at)
        want.append((run.input_mark, run.output_mark, run.rows_written))
        mark = run.output_mark
    assert [(r.input_mark, r.output_mark, r.rows_written) for r in done.runs] == want
    assert [n for *_, n in want] == [1, 2, 0, 0, 0, 1, 0]
    stored = [sorted(map(str, extract.read_curated_orders(spark, f"{scratch_dir}/{x}").collect())) for x in ("o", "single")]
    assert stored[0] == stored[1]
