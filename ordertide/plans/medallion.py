"""Medallion flow: landed JSON -> bronze -> deduplicated silver -> gate -> daily gold.

Silver semantics, per record in arrival order (each landed file is one
micro-batch, files ordered by arrival time, then path):

* keep records with an order id and an amount that parses as a number;
* drop a record as *late* when its event time is more than one day behind the
  largest event time seen in earlier files (null event times are never late);
* keep each order's first remaining record.

The batch functions here compute exactly that result declaratively, so a whole
backlog is processed by a few aggregations and joins instead of one
micro-batch per file; :mod:`ordertide.streaming.medallion` runs the same flow
incrementally with Structured Streaming.  The running maximum over files is
split in two levels (files within an arrival day, then days), so no single
task ever sees all files.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
import warnings
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.functions.columns import normalize_email, parse_instant, text_to_double, utc_date
from ordertide.operators import metrics
from ordertide.operators.quality import QualityGateError, enforce, key_checks, reported_gate
from ordertide.session import checkpoint_root, fresh_dir, load
from ordertide.sources.landing import SALES_FIELDS, record_field_names, record_text_fields, text_schema
from ordertide.sources.tables import (
    append_table,
    cluster_table,
    compact_table,
    create_partitioned_table,
    commit_version,
    current_version,
    new_version_path,
    publish_version,
    read_current,
    read_if_exists,
    write_table,
)

LATENESS = "INTERVAL 1 DAY"
SILVER_COLUMNS = (
    "order_id", "customer_email", "amount", "event_ts", "event_date", "region", "product_sku", "source_file",
)
BRONZE_COLUMNS = SALES_FIELDS + ("source_file", "ingestion_ts")
ARRIVAL_ORDER = ("arrived_at", "source_file", "line_no", "position")
SILVER_CHECKS = (
    ("null_order_ids", "null_key"),
    ("null_event_dates", "null_date"),
    ("negative_amounts", "negative_amount"),
    ("duplicate_order_ids", "duplicate_key"),
)
GOLD_SCHEMA = "event_date date, order_count bigint, total_sales double, avg_order_value double"

# Parameters of the table-level entry points.
DEFAULT_INGESTION_TS = dt.datetime(2025, 4, 15, tzinfo=dt.timezone.utc)
DEFAULT_FILES = 4
SCHEMA_CUTOFFS = (
    dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc),
    dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc),
)


def bronze_records(lines: DataFrame, ingestion_ts: dt.datetime) -> DataFrame:
    """Every landed record once, fields as text, with lineage and arrival order."""
    recs = record_text_fields(lines, SALES_FIELDS, keep=("source_file", "line_no", "arrived_at"))
    return recs.withColumn("ingestion_ts", F.lit(ingestion_ts).cast("timestamp"))


def silver_candidates(bronze: DataFrame) -> DataFrame:
    """Typed bronze records that pass the key and amount filters."""
    amount = text_to_double("amount")
    event_ts = parse_instant("timestamp")
    return bronze.select(
        "order_id",
        normalize_email("customer_email").alias("customer_email"),
        amount.alias("amount"),
        event_ts.alias("event_ts"),
        utc_date(event_ts).alias("event_date"),
        "region",
        "product_sku",
        *ARRIVAL_ORDER,
    ).where(F.col("order_id").isNotNull() & F.col("amount").isNotNull())


def file_times(candidates: DataFrame) -> DataFrame:
    """Per landed file: the largest event time among its candidates, as ``latest``.

    Kept with a checkpoint, so whatever needs these times reads the records once.
    """
    checkpoint_root(candidates.sparkSession)
    files = candidates.groupBy("source_file", "arrived_at").agg(F.max("event_ts").alias("latest"))
    return files.checkpoint(eager=True)


def file_bounds(times: DataFrame, seen_before: dt.datetime | None = None) -> DataFrame:
    """Per landed file of :func:`file_times`: the event-time bound below which its records are late.

    ``bound`` is the largest event time among candidates of strictly earlier
    files (by arrival time, then path) minus one day; null for the first file.
    ``seen_before`` is the largest event time of files handled in earlier runs.
    Computed as a running maximum within each arrival day plus the maximum of
    all earlier days.
    """
    per_file = times.withColumn("_day", utc_date("arrived_at"))
    in_day = Window.partitionBy("_day").orderBy("arrived_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)
    files = per_file.withColumn("_prev_in_day", F.max("latest").over(in_day))
    days = per_file.groupBy("_day").agg(F.max("latest").alias("_dmax"))
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_day", F.max("_dmax").over(earlier_days).alias("_prev_days"))
    seen = F.greatest(F.col("_prev_in_day"), F.col("_prev_days"), F.lit(seen_before).cast("timestamp"))
    return files.join(days, "_day").select("source_file", (seen - F.expr(LATENESS)).alias("bound"))


def _with_bounds(
    candidates: DataFrame, seen_before: dt.datetime | None = None, times: DataFrame | None = None
) -> DataFrame:
    """Attach each record's file bound.

    The bounds (one row per file) are computed once and kept with a reliable
    checkpoint, so adaptive execution knows their size when it picks the join.
    """
    times = file_times(candidates) if times is None else times
    return candidates.join(file_bounds(times, seen_before).checkpoint(eager=True), "source_file")


def _is_late(bound: Column) -> Column:
    return F.col("event_ts").isNotNull() & bound.isNotNull() & (F.col("event_ts") < bound)


def late_rows(bronze: DataFrame) -> DataFrame:
    """Records dropped as too late, with the bound that rejected them."""
    c = _with_bounds(silver_candidates(bronze))
    return c.where(_is_late(F.col("bound"))).select(
        "source_file", "line_no", "position", "order_id", "event_ts", "bound"
    )


def timely_candidates(
    bronze: DataFrame, seen_before: dt.datetime | None = None, times: DataFrame | None = None
) -> DataFrame:
    """Typed records that pass the filters and aren't late, each with its file's ``bound``.

    ``times`` are the :func:`file_times` of the same records, if the caller has them already.
    """
    return _with_bounds(silver_candidates(bronze), seen_before, times).where(~_is_late(F.col("bound")))


def silver_from_bronze(
    bronze: DataFrame, seen_before: dt.datetime | None = None, times: DataFrame | None = None
) -> DataFrame:
    """Silver: late records dropped, then each order's first remaining record kept.

    The first record is picked with ``min_by`` over the arrival order, an
    aggregation that is combined map-side, so a hot order does not pile up in
    one task.
    """
    c = timely_candidates(bronze, seen_before, times)
    payload = [x for x in SILVER_COLUMNS if x != "order_id"]
    first = F.min_by(F.struct(*payload), F.struct(*ARRIVAL_ORDER)).alias("_first")
    return c.groupBy("order_id").agg(first).select("order_id", *[F.col(f"_first.{x}").alias(x) for x in payload])


def silver_quality_gate(silver: DataFrame) -> DataFrame:
    """Null keys, null dates, negative amounts and repeated keys, in that order."""
    return key_checks(silver, "order_id", SILVER_CHECKS, amount="amount", date_column="event_date")


def drop_invalid_silver(silver: DataFrame) -> DataFrame:
    """Remove rows with a null date or a negative amount (after deduplication)."""
    return silver.where(F.col("event_date").isNotNull() & ~(F.col("amount") < 0))


class MedallionRun(NamedTuple):
    gold_path: str
    silver_path: str
    clustered_path: str
    checks: list[tuple[str, int, bool]]


def publish_gold(
    spark: SparkSession, silver_path: str, root: str, *, filtered: bool = False
) -> list[tuple[str, int, bool]]:
    """Gate silver, then replace gold (a new version of ``root/gold``, schema included).

    A failing check raises before anything is written, so gold stays as it was.
    """
    silver = spark.read.parquet(silver_path)
    if filtered:
        silver = drop_invalid_silver(silver)
    checks = enforce(silver_quality_gate(silver))
    publish_version(metrics.daily_sales(silver), f"{root}/gold")
    return checks


def cluster_version(spark: SparkSession, silver_path: str, table_root: str, files: int) -> str:
    """Write silver clustered by ``order_id`` as a new version of ``table_root``."""
    number, path = new_version_path(spark, table_root)
    cluster_table(spark.read.parquet(silver_path), path, "order_id", files)
    return commit_version(spark, table_root, number, path)


def run_medallion_batch(
    spark: SparkSession, lines: DataFrame, root: str, ingestion_ts: dt.datetime, *, filtered: bool = False
) -> MedallionRun:
    """Bronze append, silver rebuild, gate, gold replacement, clustered silver copy.

    Files already in bronze are not appended again, so a rerun with no new
    files leaves bronze and silver unchanged.
    """
    bronze_path = f"{root}/bronze"
    new = bronze_records(lines, ingestion_ts)
    existing = read_if_exists(spark, bronze_path)
    if existing is not None:
        new = new.join(existing.select("source_file").distinct(), "source_file", "left_anti")
    append_table(new, bronze_path)
    silver_path = publish_version(silver_from_bronze(spark.read.parquet(bronze_path)), f"{root}/silver")
    checks = publish_gold(spark, silver_path, root, filtered=filtered)
    clustered = cluster_version(spark, silver_path, f"{root}/silver_clustered", DEFAULT_FILES)
    return MedallionRun(current_version(spark, f"{root}/gold"), silver_path, clustered, checks)


def read_gold(spark: SparkSession, gold_root: str) -> DataFrame:
    """The current gold table, or an empty one with gold's schema when it was never published."""
    gold = read_current(spark, gold_root)
    return gold if gold is not None else spark.createDataFrame([], GOLD_SCHEMA)


def landing_schema_fields(lines: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Top-level field names of records in files arrived by ``cutoff``, with the first file holding each.

    Each file's names are made distinct first: that needs no sort, unlike ``min_by`` on texts, whose sort would hold a
    row for each field of each record.
    """
    names = record_field_names(lines.where(F.col("arrived_at") <= F.lit(cutoff))).distinct()
    first = F.min_by("source_file", F.struct("arrived_at", "source_file"))
    return names.groupBy("field_name").agg(first.alias("first_seen_file")).select(
        "field_name", F.lit("string").alias("data_type"), "first_seen_file"
    )


def evolve_stored_schema(
    spark: SparkSession, store: str, fields: DataFrame | None = None, reserved: Sequence[str] = ()
) -> StructType:
    """Widen the stored text schema by any new field names; never drop or retype a column.

    A name that differs only in case from a column or a ``reserved`` name gets none, as tables can't hold both.
    The store is a small Parquet table of ``StructType`` JSON snapshots; the
    newest snapshot is the current schema.  Only field names (bounded by the
    schema's width) are collected to the driver.
    """
    current: list[str] = []
    stored = read_if_exists(spark, store)
    latest = None if stored is None else stored.orderBy(F.col("version").desc()).first()
    if latest is not None:
        current = [f.name for f in StructType.fromJson(json.loads(latest["schema"])).fields]
    widened, taken = list(current), {name.lower() for name in [*current, *reserved]}
    for row in [] if fields is None else fields.orderBy("first_seen_file", "field_name").select("field_name").collect():
        if row.field_name.lower() not in taken:
            taken.add(row.field_name.lower())
            widened.append(row.field_name)
    schema = text_schema(widened)
    if widened != current:
        version = (latest["version"] + 1) if latest is not None else 1
        row = spark.range(1).select(
            F.lit(version).cast("int").alias("version"),
            F.lit(schema.json()).alias("schema"),
        )
        append_table(row, store)
    return schema


# Table-level entry points ---------------------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "landing_lines")


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze written once as a work table, so the JSON is parsed a single time."""
    path = f"{fresh_dir(spark, 'bronze')}/bronze"
    append_table(bronze_records(_lines(spark, tables_dir), DEFAULT_INGESTION_TS), path)
    return spark.read.parquet(path)


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_from_bronze(_bronze(spark, tables_dir))


def silver_orders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _silver(spark, tables_dir)


def late_rows_dropped_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_rows(_bronze(spark, tables_dir))


def silver_quality_gate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four checks of silver; a warning names the first that fails."""
    return reported_gate(silver_quality_gate(_silver(spark, tables_dir)))


def null_date_check_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    n = F.count_if(F.col("event_date").isNull()).cast("bigint").alias("null_event_dates")
    return _silver(spark, tables_dir).agg(n).withColumn("passed", F.col("null_event_dates") == 0)


def gold_daily_sales_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{fresh_dir(spark, 'gold')}/gold"
    write_table(metrics.daily_sales(_silver(spark, tables_dir)), path)
    return spark.read.parquet(path)


def compact_silver_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{fresh_dir(spark, 'silver-compact')}/silver"
    compact_table(_silver(spark, tables_dir), path, DEFAULT_FILES)
    return spark.read.parquet(path)


def cluster_silver_by_order_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{fresh_dir(spark, 'silver-cluster')}/silver"
    cluster_table(_silver(spark, tables_dir), path, "order_id", DEFAULT_FILES)
    return spark.read.parquet(path)


def partitioned_curated_sales_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    location = f"{fresh_dir(spark, 'curated-partitioned')}/sales_curated"
    name = f"sales_curated_{uuid.uuid4().hex[:8]}"
    schema = StructType.fromDDL("order_id string, customer_email string, amount double, event_date date")
    create_partitioned_table(spark, name, schema, location)
    rows = _silver(spark, tables_dir).select(*schema.fieldNames()).hint("rebalance", "event_date")
    rows.write.mode("append").insertInto(name)
    return spark.table(name)


def medallion_filtered_gold_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_medallion_batch(spark, _lines(spark, tables_dir), fresh_dir(spark, "medallion-filtered"),
                              DEFAULT_INGESTION_TS, filtered=True)
    return spark.read.parquet(run.gold_path)


def medallion_batch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The medallion run over the landed-lines table; gold stays empty when the gate fails."""
    root = fresh_dir(spark, "medallion")
    try:
        run_medallion_batch(spark, _lines(spark, tables_dir), root, DEFAULT_INGESTION_TS)
    except QualityGateError as failed:
        warnings.warn(f"gold was not published: {failed}", stacklevel=2)
    return read_gold(spark, f"{root}/gold")


def infer_landing_schema_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two inference runs with growing cutoffs; returns the fields seen by the last one."""
    lines = _lines(spark, tables_dir)
    store = f"{fresh_dir(spark, 'landing-schema')}/schema"
    fields = None
    for cutoff in SCHEMA_CUTOFFS:
        fields = landing_schema_fields(lines, cutoff)
        evolve_stored_schema(spark, store, fields)
    return fields


DELAY_BUCKETS = (("same day", 1), ("1 day", 2), ("2-3 days", 4), ("4-7 days", 8))


def lateness_profile(bronze: DataFrame) -> DataFrame:
    """How late valid records arrive, per arrival day and delay bucket.

    The delay is the file's arrival time minus the record's event time.  Buckets
    are ``same day`` (under one day), ``1 day``, ``2-3 days``, ``4-7 days`` and
    ``8+ days``; records stamped after their file arrived fall in ``ahead``.
    Records without an event time are counted as ``no event time``.  The
    counts show how many records a given allowed lateness would drop.
    """
    c = silver_candidates(bronze)
    delay_days = (F.unix_micros("arrived_at") - F.unix_micros("event_ts")) / F.lit(86_400_000_000)
    bucket = F.when(F.col("event_ts").isNull(), F.lit("no event time")).when(delay_days < 0, F.lit("ahead"))
    for name, upper in DELAY_BUCKETS:
        bucket = bucket.when(delay_days < upper, F.lit(name))
    bucket = bucket.otherwise(F.lit("8+ days"))
    return c.groupBy(utc_date("arrived_at").alias("arrival_date"), bucket.alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("records")
    )


def lateness_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness_profile(_bronze(spark, tables_dir))
