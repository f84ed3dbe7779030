"""Warehouse flow: landed JSON -> raw variants -> typed staging -> upsert -> checks -> mart.

Raw records keep the parsed JSON as a VARIANT with the file it came from and
its load time.  Staging projects them to typed columns without dropping
anything.  The upsert merges each order's latest valid staged row (by load
time) into the curated table; the checks run after the merge is committed and
report a failure without undoing it.
"""

from __future__ import annotations

import datetime as dt
import uuid
import warnings
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.functions.columns import (
    is_finite,
    normalize_email,
    parse_json_value,
    parse_wallclock,
    strip_ws,
    text_to_double,
    utc_date,
    utc_wallclock,
    variant_field,
    variant_text,
)
from ordertide.operators import metrics
from ordertide.operators.dedup import latest_per_key
from ordertide.operators.filters import keep_rows, rows_on_date
from ordertide.operators.quality import (
    QualityGateError,
    collect_checks,
    duplicate_key_count,
    first_failure,
    key_checks,
    list_duplicate_keys,
    negative_count,
    null_count,
    reported_gate,
    rows_on_date_count,
)
from ordertide.operators.upsert import TARGET_COLUMNS, merge_insert, merge_update, merge_upsert
from ordertide.plans.curated_store import CuratedStore
from ordertide.session import fresh_dir, load, spread_small_input
from ordertide.sources.landing import json_elements, malformed_lines, parse_lines, raw_records
from ordertide.sources.tables import (
    append_partitioned,
    append_table,
    commit_version,
    committed_versions,
    new_version_path,
    publish_version,
    publish_view,
    read_if_exists,
    write_table,
)

# Clock and calendar day used by the table-level entry points.
DEFAULT_NOW = dt.datetime(2025, 4, 15)
DEFAULT_TODAY = dt.date(2025, 3, 31)
CATCH_UP_FIRST_DAY = dt.date(2025, 1, 1)

LOAD_GATE_CHECKS = (
    ("daily_rows", "rows_today"),
    ("null_keys", "null_key"),
    ("duplicate_keys", "duplicate_key"),
    ("invalid_amounts", "negative_amount"),
)


def raw_variant_load(lines: DataFrame) -> DataFrame:
    """``(record variant, source_file, loaded_at timestamp_ntz)`` per landed record.

    ``loaded_at`` is the file's arrival time as UTC wall-clock time.
    """
    recs = raw_records(lines, keep=("source_file", "arrived_at"))
    return recs.select("record", "source_file", utc_wallclock("arrived_at").alias("loaded_at"))


def quarantine_malformed_lines(lines: DataFrame) -> DataFrame:
    """Empty or malformed landed lines, set aside so loading continues past them."""
    return malformed_lines(lines).select("line_id", "source_file", "line_no", "line", "reason")


def staged_sales(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed staging rows; bad values become null and no record is dropped.

    ``keep`` lists extra input columns passed through unchanged.
    """
    r = F.col("record")

    def text(name: str):
        # a field path on an array or scalar record is null, so no type check is needed
        return variant_text(variant_field(r, name))

    am = variant_field(r, "amount")
    am_kind = F.schema_of_variant(am)
    amount = (
        F.when(am_kind == "STRING", text_to_double(F.try_variant_get(am, "$", "string")))
        .when(am_kind.isin("BOOLEAN", "VOID") | am_kind.startswith("ARRAY") | am_kind.startswith("OBJECT"), F.lit(None))
        .otherwise(F.try_variant_get(am, "$", "double"))
    )
    ts_field = variant_field(r, "timestamp")
    ts_text = F.when(F.schema_of_variant(ts_field) == "STRING", F.try_variant_get(ts_field, "$", "string"))
    event_ts = parse_wallclock(ts_text)
    return raw.select(
        text("order_id").alias("order_id"),
        normalize_email(text("customer_email")).alias("customer_email"),
        amount.alias("amount"),
        event_ts.alias("event_ts"),
        F.to_date(event_ts).alias("event_date"),
        "source_file",
        "loaded_at",
        *keep,
    )


def valid_staged(staged: DataFrame) -> DataFrame:
    """Rows eligible for the upsert: a key and a finite amount of at least 0."""
    return keep_rows(staged, F.col("order_id").isNotNull() & is_finite("amount") & (F.col("amount") >= 0))


def latest_staged_per_order(staged: DataFrame) -> DataFrame:
    """Each order's latest valid row by load time (filtering happens before ranking).

    Ties are broken by event time, source file, amount and email, each
    descending with nulls last.
    """
    return latest_per_key(
        valid_staged(staged), ["order_id"], ["loaded_at", "event_ts", "source_file", "amount", "customer_email"]
    )


def suspect_amounts(latest: DataFrame, factor: float = 1000) -> DataFrame:
    """Orders whose amount is more than ``factor`` times the median amount of their day, with that median.

    ``latest`` holds one staged row per order and is read twice; orders without a date form one day.
    """
    medians = latest.groupBy(F.col("event_date").alias("day")).agg(F.median("amount").alias("daily_median"))
    judged = latest.join(medians, F.col("event_date").eqNullSafe(F.col("day")))
    return judged.where(F.col("amount") > F.col("daily_median") * factor).select(
        "order_id", "event_date", "amount", "daily_median", "source_file"
    )


def warehouse_load_gate(curated: DataFrame, today: dt.date) -> DataFrame:
    """Four ordered checks: rows dated today, null keys, repeated keys, negative amounts."""
    return key_checks(curated, "order_id", LOAD_GATE_CHECKS, amount="amount", date_column="event_date", today=today)


def reconcile_layers(staged: DataFrame, curated: DataFrame, by: str = "event_date") -> DataFrame:
    """Per date present in either layer: row counts on each side and their difference."""
    s = staged.groupBy(by).agg(F.count(F.lit(1)).alias("staged_rows"))
    c = curated.groupBy(F.col(by).alias("_c_date")).agg(F.count(F.lit(1)).alias("curated_rows"))
    j = s.join(c, s[by].eqNullSafe(c["_c_date"]), "full_outer")
    staged_rows = F.coalesce("staged_rows", F.lit(0)).cast("bigint")
    curated_rows = F.coalesce("curated_rows", F.lit(0)).cast("bigint")
    return j.select(
        F.coalesce(F.col(by), F.col("_c_date")).alias(by),
        staged_rows.alias("staged_rows"),
        curated_rows.alias("curated_rows"),
        (staged_rows - curated_rows).alias("difference"),
    )


# Each load has a folder under ``root/landed``: its rows by kind (``raw`` holds the
# records, ``quarantine`` the rejected lines) and the files it brought.
LANDED = "landed"
RAW_COLUMNS = ("record", "source_file", "loaded_at")
QUARANTINE_COLUMNS = ("line_id", "source_file", "line_no", "line", "reason")
_LANDED_SCHEMA = (
    "line_id bigint, source_file string, line_no int, loaded_at timestamp_ntz, "
    "record variant, line string, reason string"
)


def landed_rows(lines: DataFrame) -> DataFrame:
    """Every line parsed once: its records (``kind='raw'``) or itself as a rejected line
    (``kind='quarantine'``, with the reason).  A line holding an empty array gives no row."""
    parsed = parse_lines(lines)
    reason = F.when(strip_ws(F.col("line")) == "", F.lit("empty")).when(F.col("_v").isNull(), F.lit("malformed"))
    raw_items = F.transform(
        json_elements(F.col("_v")),
        lambda e: F.struct(
            F.lit("raw").alias("kind"), e.alias("record"),
            F.lit(None).cast("string").alias("line"), F.lit(None).cast("string").alias("reason"),
        ),
    )
    reject = F.array(
        F.struct(
            F.lit("quarantine").alias("kind"), F.lit(None).cast("variant").alias("record"),
            F.col("line").alias("line"), reason.alias("reason"),
        )
    )
    return parsed.select(
        "line_id", "source_file", "line_no", utc_wallclock("arrived_at").alias("loaded_at"),
        F.inline(F.when(reason.isNull(), raw_items).otherwise(reject)),
    )


def _loads(spark: SparkSession, root: str) -> dict[int, str]:
    """Folders of all finished loads under ``root`` by number."""
    return committed_versions(spark, f"{root}/{LANDED}")


def _landed_kind(spark: SparkSession, loads: Iterable[str], kind: str, columns: tuple[str, ...]) -> DataFrame:
    folders = [f"{load}/rows" for load in loads]
    if not folders:
        return spark.createDataFrame([], _LANDED_SCHEMA).select(*columns)
    rows = spark.read.schema(f"{_LANDED_SCHEMA}, kind string").parquet(*folders)  # columns of the other kind stay unread
    return rows.where(F.col("kind") == kind).select(*columns)


def raw_table(spark: SparkSession, root: str) -> DataFrame:
    """All raw records loaded under ``root``: ``(record, source_file, loaded_at)``."""
    return _landed_kind(spark, _loads(spark, root).values(), "raw", RAW_COLUMNS)


def quarantine_table(spark: SparkSession, root: str) -> DataFrame:
    """All lines set aside by loads under ``root``, with the reason."""
    return _landed_kind(spark, _loads(spark, root).values(), "quarantine", QUARANTINE_COLUMNS)


def unloaded_lines(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Lines of files not yet loaded under ``root``; each load has a small table of its files."""
    loads = _loads(spark, root).values()
    if not loads:
        return lines
    files = spark.read.schema("source_file string").parquet(*[f"{load}/files" for load in loads])
    return lines.join(files, "source_file", "left_anti")


def load_landed_files(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Load the files not loaded before under ``root``; return the whole raw table.

    Each line is parsed once: a load writes its records (``kind=raw``) and its
    empty or malformed lines (``kind=quarantine``) to a folder of its own, which
    counts once it is complete.  Rerunning with the same files adds nothing.
    """
    new_lines = unloaded_lines(spark, lines, root)
    if not _loads(spark, root) or not new_lines.isEmpty():
        number, path = new_version_path(spark, f"{root}/{LANDED}")
        write_table(landed_rows(new_lines), f"{path}/rows")
        write_table(new_lines.select("source_file").distinct(), f"{path}/files")
        commit_version(spark, f"{root}/{LANDED}", number, path)
    return raw_table(spark, root)


def latest_loaded_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Each order's latest valid row over all loads under ``root``.

    The result is stored with the number of the last load in it, and later calls stage only the loads since then.
    """
    loads, stored = _loads(spark, root), committed_versions(spark, f"{root}/latest")
    covered = max(stored, default=-1)
    new = [path for number, path in loads.items() if number > covered]
    if new:
        rows = valid_staged(staged_sales(_landed_kind(spark, new, "raw", RAW_COLUMNS)))
        if stored:
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(stored[covered]))
        _, path = new_version_path(spark, f"{root}/latest")
        write_table(latest_staged_per_order(rows), path)
        stored[max(loads)] = commit_version(spark, f"{root}/latest", max(loads), path)
    return spark.read.parquet(stored[max(stored)])


class RefreshResult(NamedTuple):
    mart: DataFrame
    curated_path: str
    checks: list[tuple[str, int, bool]]
    failure: QualityGateError | None


def run_warehouse_refresh(
    spark: SparkSession,
    lines: DataFrame,
    target: DataFrame,
    root: str,
    now: dt.datetime,
    today: dt.date,
    *,
    raise_on_failure: bool = True,
) -> RefreshResult:
    """Load, stage, upsert, then validate; the merged table is committed before the checks.

    Files already loaded by an earlier run under ``root`` are skipped, so raw
    holds each file once.  Raw records and malformed lines are appended under
    ``{root}/landed`` (see :func:`load_landed_files`); the merged table is written as a new version of
    ``{root}/curated_sales``.  The mart over it is published as the view
    ``mart_daily_sales``.  A failing check raises :class:`QualityGateError`
    after the commit (or is only reported when ``raise_on_failure`` is off).
    """
    load_landed_files(spark, lines, root)
    merged = merge_upsert(target, latest_loaded_per_order(spark, root), now)
    curated_path = publish_version(merged, f"{root}/curated_sales")
    curated = spark.read.parquet(curated_path)
    mart = publish_view(metrics.mart_daily_sales(curated), "mart_daily_sales")
    checks = collect_checks(warehouse_load_gate(curated, today))
    failure = first_failure(checks)
    if failure is not None and raise_on_failure:
        raise failure
    return RefreshResult(mart, curated_path, checks, failure)


REPLAY_CONTROL_SCHEMA = "run_day date, clock timestamp_ntz"


def _last_replay_run(spark: SparkSession, control: str):
    rows = read_if_exists(spark, control, REPLAY_CONTROL_SCHEMA)
    return None if rows is None else rows.orderBy(F.col("run_day").desc()).first()


def run_daily_catch_up(
    spark: SparkSession,
    lines: DataFrame,
    target: DataFrame,
    root: str,
    first_day: dt.date,
    last_day: dt.date,
) -> str:
    """Replay the refresh once per arrival day; returns the final curated folder.

    Run ``k`` has clock ``now_k`` = midnight after day ``k``, appends the lines
    that arrived before ``now_k`` and were not loaded earlier to the raw table,
    and merges the whole staging history into the current target.  New records
    were loaded after all earlier ones, so only their orders get other contents;
    for the rest of the history the merge is a new ``updated_at``, which the
    table takes from the last run's clock (see :class:`CuratedStore`).

    The lines are dealt out by day once, so a run reads its own lines only.

    A control row is stored after each run; calling the function again after
    a crash resumes after the last recorded run.  A crash between a run's raw
    append and its control row repeats that run's raw rows, which are exact
    copies and change neither the latest rows nor the merge.
    """
    raw_path, control = f"{root}/raw", f"{root}/control"
    curated = CuratedStore(spark, f"{root}/curated_sales")
    curated.start(target)
    done = _last_replay_run(spark, control)
    day, clock = (first_day, None) if done is None else (done["run_day"] + dt.timedelta(days=1), done["clock"])
    # the first run also takes what arrived before its day
    run_day = F.greatest(utc_date("arrived_at"), F.lit(first_day)).alias("run_day")
    waiting = lines.select("source_file", "arrived_at", "line", run_day).where(F.col("run_day").between(day, last_day))
    arrivals = f"{root}/arrivals/{uuid.uuid4().hex}"
    append_partitioned(waiting, arrivals, "run_day")
    days = waiting.select("run_day").distinct().collect()  # bounded by the calendar
    arrival_days = {r.run_day for r in days}
    while day <= last_day:
        clock = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        if day in arrival_days:
            new_lines = spark.read.schema(waiting.drop("run_day").schema).parquet(f"{arrivals}/run_day={day}")
            loaded = raw_variant_load(new_lines)
            run_path = f"{raw_path}/run_day={day}"
            append_table(loaded, run_path)
            # this run's records, read back from the raw table instead of parsing the lines again
            new_raw = spark.read.schema(loaded.schema).parquet(run_path)
            curated.merge(latest_staged_per_order(staged_sales(new_raw)), clock, day)
        append_table(spark.range(1).select(F.lit(day).alias("run_day"), _ntz(clock).alias("clock")), control)
        day += dt.timedelta(days=1)
    return publish_version(curated.table(clock), f"{root}/served")


def _ntz(t: dt.datetime):
    """A wall-clock literal (``timestamp_ntz``) built from text, independent of time zones."""
    return F.lit(t.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


# Table-level entry points ---------------------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "landing_lines")


def _curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "curated_sales").select(*TARGET_COLUMNS)


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_sales(raw_variant_load(_lines(spark, tables_dir)))


def _load_twice(spark: SparkSession, tables_dir: str) -> str:
    """Load all landed files into a fresh raw table, then rerun the load (which adds nothing)."""
    root = fresh_dir(spark, "raw-load")
    lines = _lines(spark, tables_dir)
    for _ in range(2):
        load_landed_files(spark, lines, root)
    return root


def raw_variant_load_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, _load_twice(spark, tables_dir))


def quarantine_malformed_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_table(spark, _load_twice(spark, tables_dir))


def staged_sales_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staged(spark, tables_dir)


def latest_staged_per_order_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_staged_per_order(_staged(spark, tables_dir))


def suspect_amounts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{fresh_dir(spark, 'latest-staged')}/latest_staged"
    write_table(latest_staged_per_order_query(spark, tables_dir), path)
    return suspect_amounts(spark.read.parquet(path))


def merge_upsert_curated_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "curated-sales")
    # both branches of the merge read the latest rows
    write_table(latest_staged_per_order(_staged(spark, tables_dir)), f"{root}/latest")
    merged = merge_upsert(_curated(spark, tables_dir), spark.read.parquet(f"{root}/latest"), DEFAULT_NOW)
    write_table(merged, f"{root}/curated_sales")
    return spark.read.parquet(f"{root}/curated_sales")


def merge_update_matched_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_update(_curated(spark, tables_dir), latest_staged_per_order(_staged(spark, tables_dir)), DEFAULT_NOW)


def merge_insert_new_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_insert(_curated(spark, tables_dir), latest_staged_per_order(_staged(spark, tables_dir)), DEFAULT_NOW)


def staged_rows_by_day_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.rows_by_day(_staged(spark, tables_dir))


def mart_daily_sales_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.mart_daily_sales(_curated(spark, tables_dir))


def warehouse_load_gate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checks after a load; a warning names the first that fails."""
    return reported_gate(warehouse_load_gate(_curated(spark, tables_dir), DEFAULT_TODAY))


def list_duplicate_keys_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return list_duplicate_keys(_curated(spark, tables_dir), ["order_id"])


def null_key_check_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_count(_curated(spark, tables_dir), "order_id", "null_order_ids")


def negative_amount_check_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return negative_count(_curated(spark, tables_dir), "amount", "invalid_amount_rows")


def duplicate_key_check_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_key_count(_curated(spark, tables_dir), ["order_id"], "duplicate_keys")


def freshness_check_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows_on_date_count(_curated(spark, tables_dir), "event_date", DEFAULT_TODAY, "daily_rows")


def orders_on_date_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows_on_date(_curated(spark, tables_dir), "event_date", DEFAULT_TODAY)


def reconcile_staging_curated_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    # staging is read twice (counts and upsert), so the raw layer is stored first
    root = fresh_dir(spark, "reconcile")
    staged = staged_sales(load_landed_files(spark, _lines(spark, tables_dir), root))
    merged = merge_upsert(_curated(spark, tables_dir), latest_loaded_per_order(spark, root), DEFAULT_NOW)
    return reconcile_layers(staged, merged)


def warehouse_refresh_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refresh with a check failure reported as a warning, so the served mart is returned."""
    result = run_warehouse_refresh(
        spark, _lines(spark, tables_dir), _curated(spark, tables_dir), fresh_dir(spark, "warehouse"),
        DEFAULT_NOW, DEFAULT_TODAY, raise_on_failure=False,
    )
    if result.failure is not None:
        warnings.warn(str(result.failure), stacklevel=2)
    return result.mart


def warehouse_daily_catchup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    last = lines.agg(F.max(utc_date("arrived_at"))).first()[0]
    last_day = last if last is not None else CATCH_UP_FIRST_DAY
    out = run_daily_catch_up(
        spark, lines, _curated(spark, tables_dir), fresh_dir(spark, "warehouse-catch-up"), CATCH_UP_FIRST_DAY, last_day
    )
    return spark.read.parquet(out)


def landing_file_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, raw records, malformed lines and records valid for the upsert.

    One pass: each line is parsed once and exploded into its records (a bad
    line or an empty array keeps one placeholder row), then conditional counts
    are summed per file with a single map-side-combined aggregation.
    """
    v = parse_json_value(F.col("line"))
    parsed = spread_small_input(lines).select("source_file", "arrived_at", v.alias("_v"))
    elems = F.when(F.col("_v").isNull(), F.array().cast("array<variant>")).otherwise(json_elements(F.col("_v")))
    exploded = parsed.select(
        "source_file", "arrived_at", F.col("_v").isNull().alias("_bad"),
        F.posexplode_outer(elems).alias("position", "record"),
    )
    staged = staged_sales(
        exploded.withColumn("loaded_at", utc_wallclock("arrived_at")),
        keep=("arrived_at", "_bad", "position"),
    )
    is_valid = F.col("order_id").isNotNull() & is_finite("amount") & (F.col("amount") >= 0)
    return staged.groupBy("source_file").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count_if(F.col("position").isNull() | (F.col("position") == 0)).cast("bigint").alias("lines"),
        F.count_if(F.col("position").isNotNull()).cast("bigint").alias("records"),
        F.count_if(F.col("_bad")).cast("bigint").alias("rejected_lines"),
        F.count_if(F.col("position").isNotNull() & is_valid).cast("bigint").alias("valid_records"),
    )


def resent_records_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: raw records, and records that are exact copies of a record in an earlier file.

    Records are compared by a hash of their canonical JSON (VARIANT objects keep
    fields in key order).  Copies are first counted per (record, file), which
    collapses repeats map-side, so a record re-sent in many files costs one row
    per file, not per copy; files are ordered by arrival time, then path.
    """
    recs = raw_records(lines, keep=("source_file", "arrived_at")).select(
        "source_file", "arrived_at", F.sha2(F.to_json("record"), 256).alias("_h")
    )
    per_file = recs.groupBy("_h", "source_file", "arrived_at").agg(F.count(F.lit(1)).alias("_n"))
    first = Window.partitionBy("_h").orderBy("arrived_at", "source_file")
    ranked = per_file.withColumn("_later", F.row_number().over(first) > 1)
    return ranked.groupBy("source_file").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.sum("_n").cast("bigint").alias("records"),
        F.sum(F.when(F.col("_later"), F.col("_n")).otherwise(0)).cast("bigint").alias("resent_records"),
    )


def resent_records_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resent_records_audit(_lines(spark, tables_dir))


def landing_file_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_file_audit(_lines(spark, tables_dir))


# Checking SQL over the tables registered as views under their names; tests
# compare the curated-table jobs above with these statements.
MART_DAILY_SALES_SQL = """
SELECT event_date, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS total_sales,
       CAST(SUM(amount) AS DOUBLE) / COUNT(amount) AS avg_order_value
FROM curated_sales GROUP BY event_date"""

LIST_DUPLICATE_KEYS_SQL = """
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS duplicate_count
FROM curated_sales GROUP BY order_id HAVING COUNT(*) > 1"""

NULL_KEY_CHECK_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_order_ids,
       COUNT(*) FILTER (WHERE order_id IS NULL) = 0 AS passed
FROM curated_sales"""

NEGATIVE_AMOUNT_CHECK_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE amount < 0) AS BIGINT) AS invalid_amount_rows,
       COUNT(*) FILTER (WHERE amount < 0) = 0 AS passed
FROM curated_sales"""

DUPLICATE_KEY_CHECK_SQL = """
WITH d AS (SELECT order_id FROM curated_sales GROUP BY order_id HAVING COUNT(*) > 1)
SELECT CAST(COUNT(*) AS BIGINT) AS duplicate_keys, COUNT(*) = 0 AS passed FROM d"""

FRESHNESS_CHECK_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE event_date = DATE '2025-03-31') AS BIGINT) AS daily_rows,
       COUNT(*) FILTER (WHERE event_date = DATE '2025-03-31') > 0 AS passed
FROM curated_sales"""

ORDERS_ON_DATE_SQL = """
SELECT order_id, customer_email, amount, event_ts, event_date, source_file, created_at, updated_at
FROM curated_sales WHERE event_date = DATE '2025-03-31'"""

WAREHOUSE_LOAD_GATE_SQL = """
WITH k AS (
  SELECT order_id, COUNT(*) AS n FROM curated_sales GROUP BY order_id
), c AS (
  SELECT (SELECT COUNT(*) FROM curated_sales WHERE event_date = DATE '2025-03-31') AS daily_rows,
         (SELECT COUNT(*) FROM curated_sales WHERE order_id IS NULL) AS null_keys,
         (SELECT COUNT(*) FROM k WHERE n > 1) AS duplicate_keys,
         (SELECT COUNT(*) FROM curated_sales WHERE amount < 0) AS invalid_amounts
)
SELECT 'daily_rows' AS "check", CAST(daily_rows AS BIGINT) AS observed, daily_rows > 0 AS passed FROM c
UNION ALL SELECT 'null_keys', null_keys, null_keys = 0 FROM c
UNION ALL SELECT 'duplicate_keys', duplicate_keys, duplicate_keys = 0 FROM c
UNION ALL SELECT 'invalid_amounts', invalid_amounts, invalid_amounts = 0 FROM c"""
