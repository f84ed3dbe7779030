"""Silver for endless feeds: deduplication that remembers recent orders only.

The silver stream of :mod:`ordertide.streaming.medallion` drops an order's later records for ever, and so must
know every order it has kept.  Here an order is forgotten once its event time lies a day behind the bound for late
records.  What a batch reads and keeps then grows with the orders of some days, not with silver.  In return, an
order can come back, at most once per landed file.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.plans.medallion import (
    ARRIVAL_ORDER,
    DEFAULT_INGESTION_TS,
    LATENESS,
    file_times,
    silver_candidates,
    timely_candidates,
)
from ordertide.sources.tables import commit_version, committed_versions, write_table
from ordertide.streaming.medallion import (
    EPOCH,
    RESTARTS,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    LandedTable,
    bronze_schema,
    run_available_now,
    run_bronze,
    stream_table,
)

REMEMBERED_SCHEMA = "order_id string, latest timestamp"


def keep_unless_remembered(timely: DataFrame, remembered: DataFrame | None) -> DataFrame:
    """Records to add to silver, and each order's latest event time among them and the remembered ones.

    Returns one row per order: (order_id, latest, kept), where ``kept`` lists its new records.  An order is remembered
    in a file if a record kept from an earlier file has an event time at most a day behind the file's bound.  Only
    the first record of an order in each file can be kept, so a hot order brings one row per file.
    """
    payload = [c for c in SILVER_COLUMNS if c != "order_id"]
    firsts = timely.groupBy("order_id", "arrived_at", "source_file").agg(
        F.min_by(F.struct("bound", F.struct(*payload).alias("row")), F.struct(*ARRIVAL_ORDER)).alias("first")
    )
    orders = firsts.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("arrived_at", "source_file", F.col("first.bound").alias("bound"), F.col("first.row").alias("row")))).alias("files")
    )
    if remembered is None:
        orders = orders.withColumn("latest", F.lit(None).cast("timestamp"))
    else:
        orders = orders.join(remembered, "order_id", "left")
    none = F.filter(F.transform("files", lambda f: f["row"]), lambda r: F.lit(False))
    seen = F.aggregate(
        "files",
        F.struct(F.col("latest"), none.alias("kept")),
        lambda known, file: F.when(F.coalesce(known["latest"] + F.expr(LATENESS) >= file["bound"], F.lit(False)), known).otherwise(
            F.struct(F.greatest(known["latest"], file["row"]["event_ts"]).alias("latest"), F.array_append(known["kept"], file["row"]).alias("kept"))
        ),
    )
    return orders.select("order_id", seen.alias("seen")).select("order_id", "seen.*")


class BoundedSilver:
    """The silver table below ``root``: a folder for each batch, with the orders remembered after it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def run(self, bronze_path: str) -> None:
        """Add all bronze records that no earlier run has seen, and stop."""
        bronze = stream_table(self.spark, bronze_path, bronze_schema())
        run_available_now(bronze.writeStream.foreachBatch(self._add).option("checkpointLocation", f"{self.root}/_chk"))

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        """A batch counts, with what it remembers, once the list of batches names its folder."""
        session = batch.sparkSession
        done = committed_versions(session, self.root)
        if batch_id in done:
            return
        before = remembered = None
        if done:
            last = [*done.values()][-1]
            remembered = session.read.schema(REMEMBERED_SCHEMA).parquet(f"{last}/remembered")
            micros = session.read.schema("micros long").parquet(f"{last}/latest").first().micros
            before = None if micros is None else EPOCH + dt.timedelta(microseconds=micros)
        path = f"{self.root}/batches/{batch_id}-{uuid.uuid4().hex[:8]}"
        times = file_times(silver_candidates(batch))
        write_table(keep_unless_remembered(timely_candidates(batch, before, times), remembered), f"{path}/orders")
        orders = session.read.parquet(f"{path}/orders")
        write_table(orders.select("order_id", F.inline("kept")).select(*SILVER_COLUMNS), f"{path}/silver")

        newest = times.agg(F.greatest(F.max("latest"), F.lit(before).cast("timestamp")).alias("newest"))
        write_table(newest.select(F.unix_micros("newest").alias("micros")), f"{path}/latest")
        micros = session.read.parquet(f"{path}/latest").first().micros
        known = orders.select("order_id", "latest")
        if remembered is not None:
            known = known.unionByName(remembered.join(known, "order_id", "left_anti"))
        if micros is not None:
            bound = F.timestamp_micros(F.lit(micros)) - F.expr(LATENESS)
            known = known.where(F.col("latest") + F.expr(LATENESS) >= bound)
        write_table(known.where("latest is not null"), f"{path}/remembered")
        commit_version(session, self.root, batch_id, path)

    def table(self) -> DataFrame:
        """All silver rows so far."""
        return self._read("silver", SILVER_SCHEMA, [*committed_versions(self.spark, self.root).values()])

    def remembered(self) -> DataFrame:
        """The orders that the next batch will know, with their latest event time."""
        return self._read("remembered", REMEMBERED_SCHEMA, [*committed_versions(self.spark, self.root).values()][-1:])

    def _read(self, part: str, schema, batches: list[str]) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{path}/{part}" for path in batches])


def bounded_silver_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with bounded memory after a series of stops and restarts."""
    landed = LandedTable(spark, tables_dir, "bounded-silver")
    silver = BoundedSilver(spark, f"{landed.root}/silver")
    for until in (*RESTARTS, None):
        run_bronze(landed.arrive(until), f"{landed.root}/bronze", f"{landed.root}/_chk/bronze", DEFAULT_INGESTION_TS)
        silver.run(f"{landed.root}/bronze")
    return silver.table()
