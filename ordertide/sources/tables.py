"""Parquet table readers and writers.

Tables are plain Parquet folders.  Nothing is ever overwritten or deleted: new
tables are written to new folders, appends add files, and a table that a job
replaces (gold, silver, an upserted target) gets a new version folder plus one
row in an append-only version log that readers follow.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_table(df: DataFrame, path: str) -> None:
    """Write a new table; fails rather than replacing anything already at ``path``."""
    df.write.mode("errorifexists").parquet(path)


VERSION_LOG = "_versions"
_VERSION_SCHEMA = "version bigint, path string"


def new_version_path(spark: SparkSession, table_root: str) -> tuple[int, str]:
    """Number and folder for a new version of the table kept under ``table_root``.

    Versions are numbered by the writer's clock in nanoseconds (one writer per
    table), so no read of the log is needed before writing; the folder name
    also carries a random suffix, so a version written by a run that crashed
    before committing never collides with a later one.
    """
    number = time.time_ns()
    return number, f"{table_root}/v{number}-{uuid.uuid4().hex[:8]}"


def commit_version(spark: SparkSession, table_root: str, number: int, path: str) -> str:
    """Make the written folder ``path`` the current version (one row appended to the log)."""
    row = spark.range(1).select(F.lit(number).cast("bigint").alias("version"), F.lit(path).alias("path"))
    append_table(row, f"{table_root}/{VERSION_LOG}")
    return path


def publish_version(df: DataFrame, table_root: str) -> str:
    """Replace a table's contents and schema by writing a new version folder.

    Readers take the current version (:func:`current_version`); earlier
    versions stay on disk until an operator removes them, so nothing is ever
    deleted by the job and a failed write leaves the current version intact.
    """
    spark = df.sparkSession
    number, path = new_version_path(spark, table_root)
    write_table(df, path)
    return commit_version(spark, table_root, number, path)


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """Folder of the table's current version, or None before the first version."""
    log = read_if_exists(spark, f"{table_root}/{VERSION_LOG}", _VERSION_SCHEMA)
    if log is None:
        return None
    row = log.orderBy(F.col("version").desc()).select("path").first()
    return None if row is None else row["path"]


def read_current(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The table's current version, or None before the first version."""
    path = current_version(spark, table_root)
    return None if path is None else spark.read.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def append_partitioned(df: DataFrame, path: str, by: str = "event_date") -> None:
    """Append rows to a folder partitioned by ``by`` (one directory per value).

    The ``rebalance`` hint clusters rows by the partition column, so each task
    writes few directories, and lets adaptive execution split a date that holds
    a large share of the rows across several tasks and files.
    """
    df.hint("rebalance", by).write.mode("append").partitionBy(by).parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query so that SQL and later jobs can build on it."""
    df.createOrReplaceTempView(name)
    return df


def create_partitioned_table(
    spark: SparkSession, name: str, schema: StructType, location: str, by: str = "event_date"
) -> None:
    """Create a Parquet table partitioned by ``by`` if it does not exist yet."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"PARTITIONED BY (`{by}`) LOCATION '{location}'"
    )


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    defaults: dict[str, str] | None = None,
) -> None:
    """Create a typed Parquet table with optional column defaults (SQL expressions).

    Fails if the name is taken; an existing table is never dropped.
    """
    defaults = defaults or {}
    cols = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" + (f" DEFAULT {defaults[f.name]}" if f.name in defaults else "")
        for f in schema.fields
    )
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{location}'")


class BucketedStore:
    """Tables kept in hash buckets of a key, so that joins on the key read them without moving their rows.

    Each version of a table is a folder; the catalog gets an entry for it, as Spark takes buckets from there.
    """

    def __init__(self, spark: SparkSession, schema: StructType | str, key: str, buckets: int):
        self.spark, self.key, self.buckets = spark, key, buckets
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(self, df: DataFrame, path: str) -> None:
        """Write a new version; a frame that isn't dealt out by the key yet should be repartitioned by it first."""
        columns = df.select(*self.schema.fieldNames())
        writer = columns.write.mode("errorifexists").bucketBy(self.buckets, self.key).sortBy(self.key)
        writer.option("path", path).saveAsTable(self._name())

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to a version that :meth:`register` gave a name, one file a bucket."""
        rows = df.select(*self.schema.fieldNames()).repartition(self.buckets, self.key)
        rows.write.mode("append").format("parquet").bucketBy(self.buckets, self.key).sortBy(self.key).saveAsTable(name)

    def read(self, path: str) -> DataFrame:
        """A version, with its buckets known to the planner; works in any later session."""
        return self.spark.table(self.register(path))

    def register(self, path: str) -> str:
        """Name of a new catalog entry for a version."""
        name = self._name()
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet "
            f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )
        return name

    @staticmethod
    def _name() -> str:
        return f"buckets_{uuid.uuid4().hex}"


def committed_versions(spark: SparkSession, table_root: str) -> dict[int, str]:
    """Folders of all versions of the table by number, oldest first."""
    log = read_if_exists(spark, f"{table_root}/{VERSION_LOG}", _VERSION_SCHEMA)
    return {} if log is None else {r.version: r.path for r in log.orderBy("version").collect()}


def register_partitioned_folder(spark: SparkSession, name: str, location: str, by: str = "event_date") -> DataFrame:
    """Expose an existing partitioned Parquet folder as a new table and discover its partitions.

    Fails if the name is taken; an existing table is never dropped.
    """
    spark.catalog.createTable(name, path=location, source="parquet")
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def read_partition_range(table: DataFrame, start: dt.date, end: dt.date, by: str = "event_date") -> DataFrame:
    """Rows whose partition value lies in ``[start, end]``; only those partitions are read."""
    return table.where(F.col(by).between(F.lit(start), F.lit(end)))


def compact_table(df: DataFrame, path: str, files: int) -> None:
    """Rewrite rows into at most ``files`` data files, keeping every row.

    ``repartition(files)`` spreads rows round-robin, so files come out about
    equal in size; empty partitions write no file.
    """
    if files < 1:
        raise ValueError("files must be positive")
    df.repartition(files).write.mode("errorifexists").parquet(path)


def cluster_table(df: DataFrame, path: str, key: str, files: int) -> None:
    """Rewrite rows so each file holds a sorted, disjoint range of ``key``.

    Range partitioning samples the key distribution, so files get similar
    sizes; a single very hot key value still lands in exactly one file, which
    is what lets a lookup on that key skip every other file.
    """
    if files < 1:
        raise ValueError("files must be positive")
    (
        df.repartitionByRange(files, F.col(key).asc_nulls_first())
        .sortWithinPartitions(F.col(key).asc_nulls_first())
        .write.mode("errorifexists")
        .parquet(path)
    )
