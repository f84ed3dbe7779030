"""Session-level helpers: table loading and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Work tables and reliable checkpoints live there so every executor can read
    them.  Only a local-mode session without a configured folder gets a fresh
    temporary folder, which is then registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder (HDFS, S3, ...) on a cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordertide-"))
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/ordertide/{name}-{uuid.uuid4().hex[:12]}"


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an under-partitioned batch input over all cores before CPU-heavy parsing.

    Large inputs (many files or row groups) already split into at least as many
    tasks as there are cores and are returned unchanged, so no shuffle is added
    at scale; a small input read as one or two splits is round-robin
    repartitioned so JSON parsing does not run on a single core.  Streaming
    inputs are returned unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
