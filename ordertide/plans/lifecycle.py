"""How orders move through their statuses, from the committed versions of the operational orders table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.functions.columns import mean_of, utc_date
from ordertide.session import load

MICROS_PER_HOUR = 3_600_000_000


def clean_status() -> Column:
    return F.upper(F.trim("status"))


def order_status_transitions(versions: DataFrame) -> DataFrame:
    """How often orders change from one status to another between consecutive versions.

    Versions follow ``updated_at``, then ``version_id``.  Null is a status of its own; an order's first
    version is no change.
    """
    known = versions.where(F.col("order_id").isNotNull())
    history = Window.partitionBy("order_id").orderBy("updated_at", "version_id")
    # a struct tells a null status from no earlier version
    steps = known.select("order_id", "updated_at", "version_id", F.struct(clean_status().alias("status")).alias("now")).select(
        "now", F.lag("now").over(history).alias("before")
    )
    changed = steps.where(F.col("before").isNotNull() & ~F.col("before.status").eqNullSafe(F.col("now.status")))
    return changed.groupBy(
        F.col("before.status").alias("from_status"), F.col("now.status").alias("to_status")
    ).agg(F.count("*").alias("changes"))


def order_status_by_day(versions: DataFrame) -> DataFrame:
    """Orders and their total amount in each status at the end of every day, quiet days included.

    An order stands as its latest version of the day or, without one, as the day before.  Only changes of status
    are added up, so an order costs as many rows as it has days with versions, however long it stands.
    """
    known = versions.where("order_id is not null").select(
        "order_id", utc_date("updated_at").alias("day"), F.struct("updated_at", "version_id").alias("place"),
        F.struct(clean_status().alias("status"), F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount")).alias("now"),
    )
    last = known.groupBy("order_id", "day").agg(F.max_by("now", "place").alias("now"))
    until = F.lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    step = lambda day, sign: F.struct(
        day.alias("day"), F.col("now.status").alias("status"), F.lit(sign).cast("long").alias("orders"), (F.col("now.amount") * sign).alias("amount")
    )
    changes = last.withColumn("until", until).select(F.inline(F.array(step(F.col("day"), 1), step(F.col("until"), -1))))
    # from here on there is a row for each day and status at most
    daily = changes.groupBy("day", "status").agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount")).where("day is not null")
    so_far = Window.partitionBy("status").orderBy("day")
    last_day = F.max("day").over(Window.partitionBy())
    until_next = F.coalesce(F.date_sub(F.lead("day").over(so_far), 1), last_day)
    standing = daily.select(
        "status", F.sum("orders").over(so_far).alias("orders"), F.sum("amount").over(so_far).cast("decimal(28,2)").alias("total_amount"),
        F.sequence("day", until_next).alias("days"),
    )
    return standing.where("orders > 0").select(F.explode("days").alias("snapshot_date"), "status", "orders", "total_amount")


def fulfilment_kpis(versions: DataFrame) -> DataFrame:
    """Per day of creation: orders, how many reached each final status, and mean hours to ship and deliver."""
    status = clean_status()

    def first(name: str) -> Column:
        return F.min(F.when(status == name.upper(), F.col("updated_at"))).alias(name)

    reached = ("shipped", "delivered", "cancelled", "refunded")
    orders = (
        versions.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("created_at").alias("created"), *[first(name) for name in reached])
    )

    def mean_hours(name: str) -> Column:
        # exact sums, so the order of rows doesn't matter
        micros = (F.unix_micros(name) - F.unix_micros("created")).cast("decimal(20,0)")
        return mean_of(F.sum(micros), F.count(name)) / MICROS_PER_HOUR

    return orders.groupBy(utc_date("created").alias("order_date")).agg(
        F.count("*").alias("orders"),
        *[F.count(name).alias(f"{name}_orders") for name in reached],
        mean_hours("shipped").alias("hours_to_ship"),
        mean_hours("delivered").alias("hours_to_deliver"),
    )


def order_status_transitions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_status_transitions(load(spark, tables_dir, "source_orders"))


def fulfilment_kpis_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fulfilment_kpis(load(spark, tables_dir, "source_orders"))


def order_status_by_day_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_status_by_day(load(spark, tables_dir, "source_orders"))


ORDER_STATUS_BY_DAY_SQL = """
with known as (
  select order_id, version_id, updated_at, upper(trim(status)) as status, coalesce(amount, 0) as amount,
         cast(timezone('UTC', updated_at) as date) as day
  from source_orders where order_id is not null
), days as (
  select cast(unnest(generate_series(min(day), max(day), interval 1 day)) as date) as snapshot_date from known
), standing as (
  select snapshot_date, order_id, status, amount,
         row_number() over (partition by snapshot_date, order_id order by updated_at desc, version_id desc) as place
  from days join known on day <= snapshot_date
)
select snapshot_date, status, count(*) as orders, cast(sum(amount) as decimal(28,2)) as total_amount
from standing where place = 1 group by all
"""
