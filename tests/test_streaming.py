"""Streaming silver: watermark and dedup across micro-batches and restarts (records made up)."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from ordertide.operators import metrics
from ordertide.plans import medallion
from ordertide.sources.landing import OTHER_FIELDS, landed_field
from ordertide.sources.tables import append_table, read_current
from ordertide.streaming import medallion as streams

CLOCK = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def land(spark, root, number, records):
    """Land one file of (order, event time) records as a table of lines."""
    lines = [
        (f"s3a://d/{number:03}.json", i, dt.datetime(2024, 2, 1) + dt.timedelta(hours=number),
         json.dumps({"order_id": o, "amount": 1, "timestamp": t}))
        for i, (o, t) in enumerate(records)
    ]
    append_table(spark.createDataFrame(lines, streams.LINES_SCHEMA).repartition(4), f"{root}/landing")


def silver(spark, root):
    landing = f"{root}/landing"
    arriving = streams.stream_table(spark, landing, streams.LINES_SCHEMA)
    return spark.read.parquet(streams.run_layers(arriving, root, CLOCK))


FILES = [
    [("a", "2024-01-10 00:00:00")],
    [("b", "2024-01-20 00:00:00"), ("edge", "2024-01-09 00:00:00"), ("over", "2024-01-08 23:59:59.999")],
    [("c", "2024-01-21 00:00:00"), ("late", "2024-01-01 00:00:00"), ("untimed", None)],
    [("a", "2024-01-22 00:00:00"), ("b", "12:30:00")],
]


@pytest.mark.parametrize("files_per_run", [1, 2, 4])
def test_late_and_repeated_orders_however_files_are_batched(spark, scratch_dir, files_per_run):
    for k, records in enumerate(FILES):
        land(spark, scratch_dir, k, records)
        if (k + 1) % files_per_run == 0:
            silver(spark, scratch_dir)
    found = {r.order_id: r.source_file[-8:] for r in silver(spark, scratch_dir).collect()}
    assert found == {"a": "000.json", "b": "001.json", "edge": "001.json", "c": "002.json", "untimed": "002.json"}


def test_bronze_keeps_every_field_as_it_landed(spark, scratch_dir):
    def run(number, *lines):
        rows = [(f"{number:03}.json", i, dt.datetime(2024, 2, 1), line) for i, line in enumerate(lines)]
        append_table(spark.createDataFrame(rows, streams.LINES_SCHEMA), f"{scratch_dir}/landing")
        streams.run_bronze_layer(streams.stream_table(spark, f"{scratch_dir}/landing", streams.LINES_SCHEMA), scratch_dir, CLOCK)

    run(0, '{"order_id": "a", "amount": -50.70, "Amount": 1e5, "coupon": "x 5.10", "position": 7}')
    run(1, '[{"order_id": 12345678901234567890123.450, "coupon": {"n": [1.50, "2.0"]}, "COUPON": true}, {"coupon": null}]')
    bronze = spark.read.schema(streams.bronze_schema(["order_id", "amount", "coupon"])).parquet(f"{scratch_dir}/bronze")
    names = ("order_id", "amount", "Amount", "coupon", "COUPON", "position")
    found = bronze.select(*[(F.col(OTHER_FIELDS)[n] if n in ("Amount", "COUPON", "position") else landed_field(bronze, n)).alias(f"f{i}") for i, n in enumerate(names)])
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("12345678901234567890123.450", None, None, '{"n":[1.50,"2.0"]}', "true", None),
        ("a", "-50.70", "1e5", "x 5.10", None, "7"),
        (None, None, None, None, None, None),
    ]
    # the field got its column for the second file
    assert bronze.where("coupon is not null").count() == 1


def test_one_large_file_loses_nothing(spark, scratch_dir):
    days = [f"2024-01-{1 + i % 28:02} 00:00:00" for i in range(400)]
    land(spark, scratch_dir, 0, [(f"o{i}", t) for i, t in enumerate(days)])
    assert silver(spark, scratch_dir).count() == 400


def test_lines_stored_together_are_parsed_by_several_tasks(spark, scratch_dir):
    lines = spark.range(4000).select(
        F.format_string("%03d.json", F.col("id") % 100).alias("source_file"), (F.col("id") / 100).cast("long").alias("line_no"),
        F.lit(CLOCK).alias("arrived_at"), F.format_string('{"order_id": "o%d"}', "id").alias("line"),
    )
    append_table(lines.coalesce(1), f"{scratch_dir}/landing")
    arriving = streams.stream_table(spark, f"{scratch_dir}/landing", streams.LINES_SCHEMA)
    streams.run_bronze(arriving, f"{scratch_dir}/bronze", f"{scratch_dir}/chk", CLOCK)
    written = spark.read.parquet(f"{scratch_dir}/bronze").groupBy(F.input_file_name()).count().collect()
    cores = spark.sparkContext.defaultParallelism
    assert sum(r["count"] for r in written) == 4000
    assert max(r["count"] for r in written) < 4000 or cores == 1


def test_text_files_are_numbered_by_line(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/text")
    with open(f"{scratch_dir}/text/a.json", "w") as fh:
        fh.write('{"order_id": "1"}\n\n{"order_id": "2"}\n')
    rows = streams.landed_files(spark.read, f"{scratch_dir}/text").orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in rows] == [(1, '{"order_id": "1"}'), (2, ""), (3, '{"order_id": "2"}')]
    arriving = streams.landed_files(spark.readStream, f"{scratch_dir}/text")
    for _ in range(2):
        streams.run_raw_variant_load(arriving, f"{scratch_dir}/raw", f"{scratch_dir}/bad", f"{scratch_dir}/chk")
    assert (spark.read.parquet(f"{scratch_dir}/raw").count(), spark.read.parquet(f"{scratch_dir}/bad").count()) == (2, 1)


def test_gold_is_published_once_the_gate_passes(spark, scratch_dir):
    land(spark, scratch_dir, 0, [("a", "2024-01-10 00:00:00"), ("b", "2024-01-10 05:00:00"), ("c", "2024-01-11 00:00:00")])
    landing = f"{scratch_dir}/landing"
    arriving = streams.stream_table(spark, landing, streams.LINES_SCHEMA)
    streams.run_medallion_stream(arriving, scratch_dir, CLOCK)
    gold = read_current(spark, f"{scratch_dir}/gold").orderBy("event_date").collect()
    assert [(r.order_count, r.total_sales, r.avg_order_value) for r in gold] == [(2, 2.0, 1.0), (1, 1.0, 1.0)]


def test_restarts_and_batch_give_the_same_silver(spark, tables_dir):
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    batch = medallion.silver_orders_query(spark, tables_dir)
    assert rows(streams.silver_restart_exactly_once(spark, tables_dir)) == rows(batch.select(*streams.SILVER_COLUMNS))
    gold = {r.event_date: r.order_count for r in streams.streaming_daily_gold(spark, tables_dir).collect()}
    assert gold == {r.event_date: r.order_count for r in metrics.daily_sales(batch).collect()}


def test_failed_gate_is_reported(spark, tables_dir):
    with pytest.warns(UserWarning, match="null_"):
        assert streams.medallion_daily_sales(spark, tables_dir).count() == 0


def test_json_file_stream_reads_each_file_once(spark, scratch_dir):
    from pyspark.sql.types import StringType, StructField, StructType

    from ordertide.streaming.medallion import run_available_now, stream_json_files

    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    schema = StructType([StructField("order_id", StringType()), StructField("amount", StringType())])
    out, chk = f"{scratch_dir}/out", f"{scratch_dir}/chk"

    def run():
        run_available_now(stream_json_files(spark, landing, schema).writeStream.format("parquet")
             .option("checkpointLocation", chk).option("path", out))

    with open(f"{landing}/a.json", "w") as fh:
        fh.write('{"order_id": "1", "amount": "2"}\n{"order_id": "2"}\n')
    run()
    with open(f"{landing}/b.json", "w") as fh:
        fh.write('{"order_id": "3", "amount": "4"}\n')
    run()
    run()
    rows = spark.read.parquet(out).collect()
    assert sorted(r.order_id for r in rows) == ["1", "2", "3"]
    assert {r.source_file.rsplit("/", 1)[-1] for r in rows} == {"a.json", "b.json"}
