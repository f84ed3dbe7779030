"""Active customers per day, week and four weeks, from one stored summary a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.columns import utc_date
from ordertide.operators.sketches import distinct_summaries, rolling_distinct
from ordertide.session import fresh_dir, load
from ordertide.sources.tables import write_table

PERIODS = {"customers_1d": 1, "customers_7d": 7, "customers_28d": 28}


def active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who placed an order in the days up to each date; the orders are read once, for the summaries."""
    orders = load(spark, tables_dir, "source_orders").where(F.col("order_id").isNotNull())
    path = f"{fresh_dir(spark, 'customers')}/daily"
    write_table(distinct_summaries(orders, [utc_date("created_at").alias("activity_date")], "customer_id"), path)
    return rolling_distinct(spark.read.parquet(path), "activity_date", PERIODS)
