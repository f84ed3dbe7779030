"""Structured Streaming version of the medallion flow.

* bronze: a file stream over the landing folder; every landed record is
  appended once, fields as text, with its file and the run's ingestion time.
  Offsets live in the checkpoint, so a rerun reads only new files.
* silver: a stream over bronze's Parquet output.  A batch may hold any number of
  landed files: each record is judged late against the files before its own, in
  the batch and in earlier runs, and an order's first arrival is appended unless
  silver has the order already.  A retried batch therefore adds nothing twice.
* gold: either recomputed in batch from silver, or maintained by a streaming
  aggregation whose running state is checkpointed.

Each stream runs with ``trigger(availableNow=True)``: it processes the
backlog and stops, which is how a scheduled job uses it.
"""

from __future__ import annotations

import datetime as dt
import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DateType, DoubleType, MapType, StringType, StructField, StructType, TimestampType

from ordertide.functions.columns import utc_wallclock
from ordertide.operators.quality import QualityGateError
from ordertide.plans.medallion import (
    DEFAULT_INGESTION_TS,
    MedallionRun,
    cluster_version,
    evolve_stored_schema,
    file_times,
    publish_gold,
    read_gold,
    silver_candidates,
    silver_from_bronze,
)
from ordertide.session import fresh_dir, load
from ordertide.sources.landing import (
    OTHER_FIELDS,
    SALES_FIELDS,
    malformed_lines,
    raw_records,
    record_text_fields,
    text_schema,
)
from ordertide.sources.tables import append_table, current_version, publish_version, read_current, read_if_exists

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
#: Times up to which files have arrived when the restart job stops; the repeated one finds no new file.
RESTARTS = tuple(dt.datetime(2025, m, d, tzinfo=dt.timezone.utc) for m, d in ((1, 20), (2, 20), (2, 20), (3, 20)))
SILVER_COLUMNS = ("order_id", "customer_email", "amount", "event_ts", "event_date", "region", "product_sku", "source_file")
SILVER_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_email", StringType()),
        StructField("amount", DoubleType()),
        StructField("event_ts", TimestampType()),
        StructField("event_date", DateType()),
        StructField("region", StringType()),
        StructField("product_sku", StringType()),
        StructField("source_file", StringType()),
    ]
)

#: A stream or table of landed lines.
LINES_SCHEMA = (
    StructType().add("source_file", "string").add("line_no", "long").add("arrived_at", "timestamp").add("line", "string")
)
BRONZE_LINEAGE = (
    StructType()
    .add("source_file", "string").add("line_no", "long").add("position", "integer")
    .add("arrived_at", "timestamp").add("ingestion_ts", "timestamp")
)


def bronze_schema(fields: Sequence[str] = SALES_FIELDS) -> StructType:
    others = StructType().add(OTHER_FIELDS, MapType(StringType(), StringType()))
    return StructType(text_schema(fields).fields + others.fields + BRONZE_LINEAGE.fields)


def stream_json_files(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Newly arrived line-delimited JSON files as a stream of typed records with their file.

    For landing folders whose record schema is fixed in advance; each file is
    read once (offsets in the query's checkpoint).  Malformed lines give rows of
    nulls, as Spark's JSON reader does in permissive mode.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .json(path)
        .withColumn("source_file", F.col("_metadata.file_path"))
    )


def stream_table(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """New rows of a Parquet table written by another stream, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def landed_files(reader: DataFrameReader | DataStreamReader, landing_dir: str) -> DataFrame:
    """Lines of landed text files with their file, position and arrival (modification) time.

    ``reader`` is ``spark.read`` or ``spark.readStream``.  A file is read whole, so its lines are numbered
    and stay in one batch however large it is (up to Spark's 2 GB a value).
    """
    options = {"wholetext": "true", "recursiveFileLookup": "true", "maxFileAge": "36500d"}
    whole = reader.format("text").options(**options).load(landing_dir).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.posexplode(F.split(F.regexp_replace("value", r"\r?\n\z", ""), "\r?\n")).alias("at", "line"),
    )
    return whole.select("source_file", (F.col("at") + 1).cast("long").alias("line_no"), "arrived_at", "line")


def run_available_now(writer) -> None:
    """Process the stream's backlog and stop (``trigger(availableNow=True)``); raise its error."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_bronze(
    lines: DataFrame, bronze_path: str, checkpoint: str, ingestion_ts: dt.datetime, fields: Sequence[str] = SALES_FIELDS
) -> None:
    """Append every record of a stream of landed lines to bronze and stop when the backlog is done."""
    lineage = [c for c in BRONZE_LINEAGE.fieldNames() if c not in ("position", "ingestion_ts")]
    recs = record_text_fields(lines, fields, keep=lineage)
    out = recs.withColumn("ingestion_ts", F.lit(ingestion_ts).cast("timestamp"))
    run_available_now(
        out.select(*bronze_schema(fields).fieldNames())
        .writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", bronze_path)
    )


def run_silver(
    spark: SparkSession, bronze_path: str, silver_path: str, checkpoint: str, fields: Sequence[str] = SALES_FIELDS
) -> None:
    """Clean new bronze records, drop late ones and append the first arrival of each new order to silver.

    The greatest event time of each batch is kept under the checkpoint and bounds the lateness of later ones.
    """
    seen_path = f"{checkpoint}/event_times"

    def append(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        seen = read_if_exists(session, seen_path, "batch_id long, latest timestamp")
        before = None
        if seen is not None:
            micros = seen.where(F.col("batch_id") < batch_id).agg(F.max(F.unix_micros("latest"))).first()[0]
            before = None if micros is None else EPOCH + dt.timedelta(microseconds=micros)
        times = file_times(silver_candidates(batch))
        rows = silver_from_bronze(batch, before, times).select(*SILVER_COLUMNS)
        silver = read_if_exists(session, silver_path, SILVER_SCHEMA)
        if silver is not None:
            rows = rows.join(silver.select("order_id"), "order_id", "left_anti").select(*SILVER_COLUMNS)
        append_table(rows, silver_path)
        latest = times.agg(F.max("latest").alias("latest"))
        append_table(latest.select(F.lit(batch_id).cast("long").alias("batch_id"), "latest"), seen_path)

    bronze = stream_table(spark, bronze_path, bronze_schema(fields))
    run_available_now(bronze.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint))


def run_streaming_gold(
    spark: SparkSession, silver_path: str, gold_path: str, checkpoint: str
) -> None:
    """Maintain the daily aggregate from the silver stream.

    Silver holds one row per order, so the distinct order count per day is the
    number of rows; the running counts and sums are kept in the checkpoint and
    the complete result replaces the gold table after every batch.
    """
    silver = stream_table(spark, silver_path, SILVER_SCHEMA)
    agg = silver.groupBy("event_date").agg(
        F.count("order_id").alias("order_count"),
        F.sum("amount").alias("total_sales"),
        F.avg("amount").alias("avg_order_value"),
    )

    def replace_gold(batch: DataFrame, _epoch: int) -> None:
        publish_version(batch, gold_path)

    run_available_now(
        agg.writeStream.outputMode("complete").foreachBatch(replace_gold).option("checkpointLocation", checkpoint)
    )


def run_raw_variant_load(lines: DataFrame, raw_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Warehouse ingestion as two streams over landed lines.

    Every JSON record is appended to ``raw_path`` as ``(record variant,
    source_file, loaded_at)`` with arrays unwrapped, and every empty or
    malformed line to ``quarantine_path``, so loading continues past bad input.
    ``loaded_at`` is the file's arrival time as UTC wall-clock time.  Each
    stream keeps its own checkpoint, so every file is loaded once across
    restarts.
    """
    raw = raw_records(lines, keep=("source_file", "arrived_at")).select(
        "record", "source_file", utc_wallclock("arrived_at").alias("loaded_at")
    )
    bad = malformed_lines(lines).select("source_file", "line", "reason")
    for rows, name, path in ((raw, "raw", raw_path), (bad, "quarantine", quarantine_path)):
        run_available_now(
            rows.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/{name}").option("path", path)
        )


def run_bronze_layer(arriving: DataFrame, root: str, ingestion_ts: dt.datetime) -> list[str]:
    """Bring bronze under ``root`` up to date, and give new fields a column from the next run on.

    Returns the fields that have columns.  Until a field has one, and for good if its name differs from a column's
    only in case, ``other_fields`` keeps it: see :func:`ordertide.sources.landing.landed_field`.
    """
    spark, store, bronze = arriving.sparkSession, f"{root}/schema", f"{root}/bronze"
    fields = list(dict.fromkeys([*SALES_FIELDS, *evolve_stored_schema(spark, store).fieldNames()]))
    run_bronze(arriving, bronze, f"{root}/_chk/bronze", ingestion_ts, fields)
    rows = read_if_exists(spark, bronze, bronze_schema(fields))
    if rows is not None:
        new = rows.where((F.col("ingestion_ts") == F.lit(ingestion_ts)) & F.col(OTHER_FIELDS).isNotNull())
        names = new.select("source_file", F.explode(F.map_keys(OTHER_FIELDS)).alias("field_name"))
        found = names.groupBy("field_name").agg(F.min("source_file").alias("first_seen_file"))
        evolve_stored_schema(spark, store, found, reserved=bronze_schema(fields).fieldNames())
    return fields


def run_layers(arriving: DataFrame, root: str, ingestion_ts: dt.datetime) -> str:
    """Bring bronze and silver under ``root`` up to date with a stream of landed lines; return silver's path."""
    fields = run_bronze_layer(arriving, root, ingestion_ts)
    run_silver(arriving.sparkSession, f"{root}/bronze", f"{root}/silver", f"{root}/_chk/silver", fields)
    return f"{root}/silver"


def run_medallion_stream(
    arriving: DataFrame, root: str, ingestion_ts: dt.datetime, files: int = 4
) -> MedallionRun:
    """The medallion job on streams: schema, bronze, silver, gate, gold, clustered silver.

    Bronze and silver resume from their checkpoints under ``root/_chk``; the
    gate raises :class:`QualityGateError` before gold is touched; silver is
    finally rewritten clustered by ``order_id`` into ``root/silver_clustered``.
    """
    spark, silver = arriving.sparkSession, run_layers(arriving, root, ingestion_ts)
    checks = publish_gold(spark, silver, root)
    clustered = cluster_version(spark, silver, f"{root}/silver_clustered", files)
    return MedallionRun(current_version(spark, f"{root}/gold"), silver, clustered, checks)


# Jobs over a table of landed lines --------------------------------------------------


class LandedTable:
    """Landed lines copied to a folder under the work root as they arrive, and streamed from there."""

    def __init__(self, spark: SparkSession, tables_dir: str, name: str):
        self.spark, self.lines = spark, load(spark, tables_dir, "landing_lines").select(*LINES_SCHEMA.fieldNames())
        self.root = fresh_dir(spark, name)
        self.until: dt.datetime | None = None

    def arrive(self, until: dt.datetime | None = None) -> DataFrame:
        """Land the files that arrived up to ``until`` (None: all others); give the stream of all landed lines."""
        new = self.lines
        if self.until is not None:
            new = new.where(F.col("arrived_at") > F.lit(self.until))
        if until is not None:
            new = new.where(F.col("arrived_at") <= F.lit(until))
        append_table(new, f"{self.root}/landing")
        self.until = until
        return stream_table(self.spark, f"{self.root}/landing", LINES_SCHEMA)


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze of all landed lines; the second run finds no new files and adds nothing."""
    table = LandedTable(spark, tables_dir, "bronze-stream")
    arriving = table.arrive()
    for _ in range(2):
        run_bronze_layer(arriving, table.root, DEFAULT_INGESTION_TS)
    return spark.read.parquet(f"{table.root}/bronze").select(*SALES_FIELDS, "source_file", "ingestion_ts")


def silver_restart_exactly_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after a series of stops and restarts, the last one up to the newest file."""
    table = LandedTable(spark, tables_dir, "restarts")
    for until in (*RESTARTS, None):
        silver = run_layers(table.arrive(until), table.root, DEFAULT_INGESTION_TS)
    return spark.read.parquet(silver).select(*SILVER_COLUMNS)


def streaming_daily_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales maintained from the silver stream."""
    table = LandedTable(spark, tables_dir, "streaming-gold")
    silver = run_layers(table.arrive(), table.root, DEFAULT_INGESTION_TS)
    run_streaming_gold(spark, silver, f"{table.root}/gold", f"{table.root}/_chk/gold")
    return read_current(spark, f"{table.root}/gold")


def medallion_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold after the streaming medallion job; where the gate fails it warns and gold stays as it was."""
    table = LandedTable(spark, tables_dir, "medallion-stream")
    try:
        run_medallion_stream(table.arrive(), table.root, DEFAULT_INGESTION_TS)
    except QualityGateError as failed:
        warnings.warn(f"gold was not published: {failed}", stacklevel=2)
    return read_gold(spark, f"{table.root}/gold")
