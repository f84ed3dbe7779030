"""Order history: each state of an order with the time in which it held.

Committed order versions become states with validity intervals, so that any order can be read as it stood at any
past time.  Open states, one per order, are stored in buckets of ``order_id``; a load joins its new versions to
them there and replaces them.  Closed states never change and are only added to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.functions.columns import strip_ws
from ordertide.session import fresh_dir, load
from ordertide.sources.tables import BucketedStore, commit_version, committed_versions, new_version_path, write_table

STATE = ("customer_id", "amount", "status")
OPEN_SCHEMA = "order_id bigint, customer_id bigint, amount decimal(18,2), status string, valid_from timestamp"
#: Buckets of the open states; about 200 MB each is a good size, and the number is fixed for a table's life.
BUCKETS = 16
#: Times up to which the table-level job loads versions; the last load repeats the one before.
LOADS = tuple(dt.datetime(2025, m, d, tzinfo=dt.timezone.utc) for m, d in ((2, 1), (3, 1)))


def valid_versions(versions: DataFrame) -> DataFrame:
    """One version per order and commit time: (order_id, updated_at, state).

    Versions without an order or with a null or negative amount are left out.  Of versions that share a commit time
    the greatest ``version_id`` counts.
    """
    status = F.upper(strip_ws("status")).alias("status")
    state = F.struct("customer_id", F.col("amount").cast("decimal(18,2)").alias("amount"), status)
    kept = versions.where("order_id is not null and amount >= 0")
    return kept.groupBy("order_id", "updated_at").agg(F.max_by(state, "version_id").alias("state"))


def state_changes(versions: DataFrame, open_states: DataFrame | None = None) -> DataFrame:
    """New states (order_id, state, valid_from, valid_to, first) that ``versions`` bring after the open ones.

    Successive equal states are one.  ``first`` marks an order's earliest new state, which ends its open one.
    Versions up to the start of the open state have been loaded before and change nothing.
    """
    before: Column = F.lag("state").over(order := Window.partitionBy("order_id").orderBy("updated_at"))
    rows = valid_versions(versions)
    if open_states is not None:
        held = open_states.select("order_id", F.struct(*STATE).alias("held"), F.col("valid_from").alias("held_from"))
        rows = rows.join(held, "order_id", "left").where("held_from is null or updated_at > held_from")
        before = F.coalesce(before, F.col("held"))
    changed = rows.withColumn("before", before).where("before is null or not (state <=> before)")
    return changed.select(
        "order_id", "state", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(order).alias("valid_to"),
        (F.row_number().over(order) == 1).alias("first"),
    )


class OrderHistory:
    """The stored history below ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark, self.root = spark, root
        self.store = BucketedStore(spark, OPEN_SCHEMA, "order_id", buckets)

    def load(self, versions: DataFrame) -> None:
        """Add order versions.  Loads follow commit time; versions loaded before may come again.

        Both parts of a load count once its folder is in the list of versions, so a failed load leaves the history
        as it was.
        """
        done = [*committed_versions(self.spark, self.root).values()]
        number, path = new_version_path(self.spark, self.root)
        held = self.store.read(f"{done[-1]}/open") if done else None
        write_table(state_changes(versions, held), f"{path}/changes")
        changes = self.spark.read.parquet(f"{path}/changes")
        newest = changes.where("valid_to is null").select("order_id", "state.*", "valid_from")
        closed = changes.where("valid_to is not null").select("order_id", "state.*", "valid_from", "valid_to")
        if held is None:
            self.store.write(newest.repartition(self.store.buckets, "order_id"), f"{path}/open")
        else:
            ends = changes.where("first").select("order_id", F.col("valid_from").alias("valid_to"))
            closed = closed.unionByName(held.join(ends, "order_id").select(*closed.columns))
            # an outer join keeps each bucket in its task, so that the new version has the same buckets
            new = newest.select("order_id", F.struct(*STATE, "valid_from").alias("new"))
            state = lambda c: F.when(F.col("new").isNull(), F.col(c)).otherwise(F.col(f"new.{c}")).alias(c)
            self.store.write(held.join(new, "order_id", "full").select("order_id", *map(state, (*STATE, "valid_from"))), f"{path}/open")
        write_table(closed, f"{path}/closed")
        commit_version(self.spark, self.root, number, path)

    def states(self) -> DataFrame:
        """All states: (order_id, customer_id, amount, status, valid_from, valid_to, is_current)."""
        done = [*committed_versions(self.spark, self.root).values()]
        closed_schema = f"{OPEN_SCHEMA}, valid_to timestamp"
        if not done:
            rows = self.spark.createDataFrame([], closed_schema)
        else:
            closed = self.spark.read.schema(closed_schema).parquet(*[f"{path}/closed" for path in done])
            rows = closed.unionByName(self.spark.read.schema(OPEN_SCHEMA).parquet(f"{done[-1]}/open"), allowMissingColumns=True)
        return rows.withColumn("is_current", F.col("valid_to").isNull())

    def as_of(self, time: dt.datetime) -> DataFrame:
        """Each order as it stood at ``time``."""
        return self.states().where((F.col("valid_from") <= F.lit(time)) & (F.col("is_current") | (F.col("valid_to") > F.lit(time))))


def order_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history after three loads by commit time and a repeated one."""
    history = OrderHistory(spark, fresh_dir(spark, "order-history"))
    versions = load(spark, tables_dir, "source_orders")
    bounds = [None, *LOADS, None]
    periods = [*zip(bounds, bounds[1:]), (bounds[-2], None)]
    for since, until in periods:
        part = versions if since is None else versions.where(F.col("updated_at") >= F.lit(since))
        history.load(part if until is None else part.where(F.col("updated_at") < F.lit(until)))
    return history.states()
