"""Incremental extract of committed order versions past a high-water mark.

A run reads the source rows committed strictly after the mark, cleans them,
keeps the latest version per order, checks the batch, appends it to a folder
partitioned by ``event_date`` and returns the next mark: the greatest
``event_ts`` written, or the old mark when nothing was written.

The batch is materialised once with a reliable ``checkpoint()`` so that the
checks, the write and the summary all see the same rows, even when the source
is a live database.  Runs are at-least-once: a crash after the append but
before the control row is stored repeats that batch on retry, and readers
take the latest version per order.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.columns import utc_date
from ordertide.operators.dedup import dedup_by_key, latest_per_key
from ordertide.operators.filters import drop_null_rows, keep_non_negative, rows_after_mark
from ordertide.operators.quality import enforce_totals, key_check_totals, key_checks
from ordertide.session import checkpoint_root, fresh_dir, load
from ordertide.sources.tables import (
    append_partitioned,
    append_table,
    read_if_exists,
    read_partition_range,
    register_partitioned_folder,
)

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)
SOURCE_COLUMNS = ("order_id", "customer_id", "amount", "status", "created_at", "updated_at")
EXTRACT_CHECKS = (
    ("null_order_ids", "null_key"),
    ("negative_amounts", "negative_amount"),
    ("duplicate_orders", "duplicate_key"),
)

# Parameters of the table-level entry points: one run with this mark and clock,
# and a daily catch-up starting at CATCH_UP_START with CATCH_UP_FIRST_RUN.
DEFAULT_MARK = dt.datetime(2025, 3, 1, tzinfo=UTC)
DEFAULT_NOW = dt.datetime(2025, 4, 21, tzinfo=UTC)
CATCH_UP_START = dt.datetime(2024, 12, 31, tzinfo=UTC)
CATCH_UP_FIRST_RUN = dt.datetime(2025, 1, 2, tzinfo=UTC)
DEFAULT_JOB = "orders_extract"
DEFAULT_RANGE = (dt.date(2025, 2, 1), dt.date(2025, 2, 14))


def extract_after_mark(source: DataFrame, mark: dt.datetime) -> DataFrame:
    """The six order columns of rows committed strictly after ``mark`` (pushed to the scan)."""
    return rows_after_mark(source.select(*SOURCE_COLUMNS), "updated_at", mark)


def clean_source_orders(rows: DataFrame, now: dt.datetime) -> DataFrame:
    """Double amount, trimmed upper-case status, event time/date and processing stamp.

    Keeps rows with an order id and a non-negative amount; repeated orders stay.
    """
    typed = rows.withColumns(
        {
            "amount": F.col("amount").cast("double"),
            "status": F.upper(F.trim("status")),
            "event_ts": F.col("updated_at"),
            "event_date": utc_date("updated_at"),
            "processed_at": F.lit(now).cast("timestamp"),
        }
    )
    return keep_non_negative(drop_null_rows(typed, ["order_id", "amount"]), "amount")


def latest_order_version(clean: DataFrame) -> DataFrame:
    """One row per order: the version with the latest ``updated_at`` (ties broken by value)."""
    return latest_per_key(clean, ["order_id"], ["updated_at", "amount", "status", "customer_id", "created_at"])


def dedup_orders_any(clean: DataFrame) -> DataFrame:
    """One arbitrary row per order."""
    return dedup_by_key(clean, ["order_id"])


def extract_quality_gate(batch: DataFrame) -> DataFrame:
    """Null keys, negative amounts and repeated orders, in that order."""
    return key_checks(batch, "order_id", EXTRACT_CHECKS, amount="amount")


def next_high_water_mark(batch: DataFrame, mark: dt.datetime) -> DataFrame:
    """Greatest ``event_ts`` of the surviving rows, or ``mark`` when there are none."""
    return batch.agg(F.coalesce(F.max("event_ts"), F.lit(mark).cast("timestamp")).alias("new_watermark"))


def prepare_batch(source: DataFrame, mark: dt.datetime, now: dt.datetime) -> DataFrame:
    return latest_order_version(clean_source_orders(extract_after_mark(source, mark), now))


class ExtractRun(NamedTuple):
    summary: DataFrame
    input_mark: dt.datetime
    output_mark: dt.datetime
    rows_written: int


def run_incremental_extract(source: DataFrame, target: str, mark: dt.datetime, now: dt.datetime) -> ExtractRun:
    """One extract run; raises :class:`QualityGateError` before writing anything on failure.

    The checks and the run's output mark and row count come from one pass over
    the materialized batch.
    """
    spark = source.sparkSession
    checkpoint_root(spark)
    batch = prepare_batch(source, mark, now).checkpoint(eager=True)
    extra = {
        "_mark_us": (F.max(F.unix_micros("event_ts")), F.max),
        "_rows": (F.count(F.lit(1)), F.sum),
    }
    totals = key_check_totals(batch, "order_id", EXTRACT_CHECKS, amount="amount", extra=extra).first()
    enforce_totals(totals, EXTRACT_CHECKS)
    append_partitioned(batch, target)
    out_mark = mark if totals["_mark_us"] is None else EPOCH + dt.timedelta(microseconds=int(totals["_mark_us"]))
    rows = int(totals["_rows"] or 0)
    summary = spark.range(1).select(
        F.lit(mark).cast("timestamp").alias("input_mark"),
        F.lit(out_mark).cast("timestamp").alias("output_mark"),
        F.lit(rows).cast("bigint").alias("rows_written"),
    )
    return ExtractRun(summary, mark, out_mark, rows)


def _as_of(source: DataFrame, t: dt.datetime) -> DataFrame:
    """The source as it stood at ``t``: only versions committed at or before ``t``."""
    return source.where(F.col("updated_at") <= F.lit(t))


def copy_by_commit_day(source: DataFrame, after: dt.datetime, until: dt.datetime) -> DataFrame:
    """The versions committed in ``(after, until]``, read once and stored in a new folder by ``commit_day`` (UTC)."""
    spark = source.sparkSession
    rows = _as_of(extract_after_mark(source, after), until).withColumn("commit_day", utc_date("updated_at"))
    path = fresh_dir(spark, "commit-days")
    append_partitioned(rows, path, "commit_day")
    return spark.read.schema(rows.schema).parquet(path)


def _utc_day(t: dt.datetime) -> dt.date:
    return t.astimezone(UTC).date()


CURATED_COLUMNS = SOURCE_COLUMNS + ("event_ts", "event_date", "processed_at")


def read_curated_orders(spark: SparkSession, path: str) -> DataFrame:
    """The curated orders folder, partitions discovered, in the batch's column order."""
    return spark.read.parquet(path).select(*CURATED_COLUMNS)


CONTROL_SCHEMA = "job string, input_mark timestamp, output_mark timestamp, rows_written bigint, run_at timestamp"


def record_control_row(spark: SparkSession, control: str, job: str, run: ExtractRun, run_at: dt.datetime) -> None:
    """Append one control row after a successful run."""
    row = spark.range(1).select(
        F.lit(job).alias("job"),
        F.lit(run.input_mark).cast("timestamp").alias("input_mark"),
        F.lit(run.output_mark).cast("timestamp").alias("output_mark"),
        F.lit(run.rows_written).cast("bigint").alias("rows_written"),
        F.lit(run_at).cast("timestamp").alias("run_at"),
    )
    append_table(row, control)


def current_marks(spark: SparkSession, control: str, job: str, start: dt.datetime) -> DataFrame:
    """Per job: greatest stored output mark (``start`` when none) and number of runs."""
    rows = read_if_exists(spark, control, CONTROL_SCHEMA)
    if rows is None:
        rows = spark.createDataFrame([], CONTROL_SCHEMA)
    seed = spark.createDataFrame([(job,)], "job string")
    per_job = rows.groupBy("job").agg(F.max("output_mark").alias("_m"), F.count(F.lit(1)).alias("runs"))
    return seed.join(per_job, "job", "full_outer").select(
        "job",
        F.coalesce("_m", F.lit(start).cast("timestamp")).alias("current_mark"),
        F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
    )


def run_times(source: DataFrame, first: dt.datetime) -> list[dt.datetime]:
    """Daily run times from ``first`` up to the first run strictly after the latest commit."""
    latest_us = source.agg(F.max(F.unix_micros("updated_at"))).first()[0]
    if latest_us is None:
        return [first]
    latest = EPOCH + dt.timedelta(microseconds=int(latest_us))
    times = [first]
    while times[-1] <= latest:
        times.append(times[-1] + dt.timedelta(days=1))
    return times


class CatchUp(NamedTuple):
    target: str
    control: str
    runs: list[ExtractRun]


def last_run(spark: SparkSession, control: str, job: str) -> tuple[dt.datetime, dt.datetime] | None:
    """``(run_at, output_mark)`` of the job's latest stored run, or None before the first run."""
    rows = read_if_exists(spark, control, CONTROL_SCHEMA)
    if rows is None:
        return None
    row = (
        rows.where(F.col("job") == job)
        .agg(F.max(F.unix_micros("run_at")).alias("at"), F.max(F.unix_micros("output_mark")).alias("mark"))
        .first()
    )
    if row is None or row["at"] is None:
        return None
    return EPOCH + dt.timedelta(microseconds=int(row["at"])), EPOCH + dt.timedelta(microseconds=int(row["mark"]))


def run_catch_up(
    spark: SparkSession,
    source: DataFrame,
    target: str,
    control: str,
    job: str,
    start: dt.datetime,
    times: list[dt.datetime],
) -> CatchUp:
    """Run the extract once per time in ``times``, carrying the mark from run to run.

    Run ``k`` sees only versions committed at or before ``times[k]``; its
    clock is ``times[k]``; a control row is stored after each successful run.
    After a crash, calling it again resumes: runs already recorded in the
    control table are skipped and the stored mark is used.

    Several runs share one read of the source: its rows are first copied by
    commit day, and each run reads only the days from its mark to its clock.
    """
    mark = start
    done = last_run(spark, control, job)
    if done is not None:
        last_at, mark = done
        times = [t for t in times if t > last_at]
    days = copy_by_commit_day(source, mark, max(times)) if len(times) > 1 else None
    runs = []
    for t in times:
        rows = source if days is None else read_partition_range(days, _utc_day(mark), _utc_day(t), "commit_day")
        run = run_incremental_extract(_as_of(rows, t), target, mark, t)
        record_control_row(spark, control, job, run, t)
        runs.append(run)
        mark = run.output_mark
    return CatchUp(target, control, runs)


def catch_up_for_tables(spark: SparkSession, tables_dir: str) -> CatchUp:
    """Daily catch-up over ``source_orders`` into new folders."""
    source = load(spark, tables_dir, "source_orders")
    root = fresh_dir(spark, "extract-catch-up")
    return run_catch_up(
        spark, source, f"{root}/curated_orders", f"{root}/control", DEFAULT_JOB,
        CATCH_UP_START, run_times(source, CATCH_UP_FIRST_RUN),
    )


# Table-level entry points ---------------------------------------------------------


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "source_orders")


def extract_after_mark_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_after_mark(_source(spark, tables_dir), DEFAULT_MARK)


def clean_source_orders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_source_orders(extract_after_mark(_source(spark, tables_dir), DEFAULT_MARK), DEFAULT_NOW)


def latest_order_version_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_batch(_source(spark, tables_dir), DEFAULT_MARK, DEFAULT_NOW)


def dedup_orders_any_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_orders_any(
        clean_source_orders(extract_after_mark(_source(spark, tables_dir), DEFAULT_MARK), DEFAULT_NOW)
    )


def extract_quality_gate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_quality_gate(prepare_batch(_source(spark, tables_dir), DEFAULT_MARK, DEFAULT_NOW))


def next_high_water_mark_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return next_high_water_mark(prepare_batch(_source(spark, tables_dir), DEFAULT_MARK, DEFAULT_NOW), DEFAULT_MARK)


def append_curated_orders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = f"{fresh_dir(spark, 'curated-orders')}/curated_orders"
    append_partitioned(prepare_batch(_source(spark, tables_dir), DEFAULT_MARK, DEFAULT_NOW), target)
    return read_curated_orders(spark, target)


def incremental_order_extract_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = f"{fresh_dir(spark, 'incremental-extract')}/curated_orders"
    return run_incremental_extract(_source(spark, tables_dir), target, DEFAULT_MARK, DEFAULT_NOW).summary


def extract_run_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental_order_extract_query(spark, tables_dir)


def extract_catch_up_runs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_curated_orders(spark, catch_up_for_tables(spark, tables_dir).target)


def record_high_water_mark_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    done = catch_up_for_tables(spark, tables_dir)
    return current_marks(spark, done.control, DEFAULT_JOB, CATCH_UP_START)


def read_partition_range_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    done = catch_up_for_tables(spark, tables_dir)
    table = register_partitioned_folder(spark, f"curated_orders_{uuid.uuid4().hex}", done.target)
    return read_partition_range(table, *DEFAULT_RANGE).select(*CURATED_COLUMNS)


# Checking SQL over the tables registered as views under their names, with the
# entry points' mark (2025-03-01) and clock (2025-04-21); tests compare the jobs
# above with these statements.
_CLEAN_CTE = """
WITH c AS (
  SELECT order_id, customer_id, CAST(amount AS DOUBLE) AS amount, upper(trim(status)) AS status,
         created_at, updated_at, updated_at AS event_ts, CAST(timezone('UTC', updated_at) AS DATE) AS event_date,
         TIMESTAMPTZ '2025-04-21 00:00:00+00' AS processed_at
  FROM source_orders
  WHERE updated_at > TIMESTAMPTZ '2025-03-01 00:00:00+00'
    AND order_id IS NOT NULL AND amount IS NOT NULL AND amount >= 0
)"""

EXTRACT_AFTER_MARK_SQL = """
SELECT order_id, customer_id, amount, status, created_at, updated_at
FROM source_orders WHERE updated_at > TIMESTAMPTZ '2025-03-01 00:00:00+00'"""

CLEAN_SOURCE_ORDERS_SQL = _CLEAN_CTE + " SELECT * FROM c"

NEXT_HIGH_WATER_MARK_SQL = _CLEAN_CTE + """
SELECT COALESCE(MAX(event_ts), TIMESTAMPTZ '2025-03-01 00:00:00+00') AS new_watermark FROM c"""

EXTRACT_RUN_SUMMARY_SQL = _CLEAN_CTE + """
SELECT TIMESTAMPTZ '2025-03-01 00:00:00+00' AS input_mark,
       COALESCE(MAX(event_ts), TIMESTAMPTZ '2025-03-01 00:00:00+00') AS output_mark,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS rows_written
FROM c"""

EXTRACT_QUALITY_GATE_SQL = _CLEAN_CTE + """
, b AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
k AS (SELECT order_id, COUNT(*) AS n FROM b GROUP BY order_id),
t AS (SELECT (SELECT COUNT(*) FROM b WHERE order_id IS NULL) AS null_order_ids,
             (SELECT COUNT(*) FROM b WHERE amount < 0) AS negative_amounts,
             (SELECT COUNT(*) FROM k WHERE n > 1) AS duplicate_orders)
SELECT 'null_order_ids' AS "check", CAST(null_order_ids AS BIGINT) AS observed, null_order_ids = 0 AS passed FROM t
UNION ALL SELECT 'negative_amounts', negative_amounts, negative_amounts = 0 FROM t
UNION ALL SELECT 'duplicate_orders', duplicate_orders, duplicate_orders = 0 FROM t"""
