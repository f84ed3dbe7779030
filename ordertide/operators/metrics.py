"""Sales metrics for the dashboard and the marts.

All aggregates are exact: money stays ``decimal`` through the sums and averages
are computed as ``sum(x) as double / count``, which is reproducible.  Distinct
order counts use Spark's two-phase distinct aggregation (group by key + order
first, map-side combined), so a hot order or a hot day is collapsed before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.columns import mean_of
from ordertide.operators.filters import drop_null_rows

DASHBOARD_KEYS = ("event_date", "region", "product_category")


def valid_sales_lines(lines: DataFrame) -> DataFrame:
    """Line-level sales usable for metrics: order, date and amount all present."""
    return drop_null_rows(lines, ["order_id", "event_date", "amount"])


def daily_sales_metrics(lines: DataFrame) -> DataFrame:
    """Per (event_date, region, product_category): distinct orders, revenue, mean line amount.

    Null region or category values are groups of their own; values are used as
    stored (case and spaces count); repeated rows are all counted.
    """
    return (
        valid_sales_lines(lines)
        .groupBy(*DASHBOARD_KEYS)
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.sum("amount").alias("total_revenue"),
            F.count(F.lit(1)).alias("_rows"),
        )
        .select(
            *DASHBOARD_KEYS,
            "order_count",
            "total_revenue",
            mean_of("total_revenue", "_rows").alias("avg_order_value"),
        )
    )


def kpi_summary(metrics: DataFrame) -> DataFrame:
    """One KPI row: total revenue, summed group order counts and their ratio.

    An order present in several groups counts once per group.  Empty input
    gives one row of nulls.
    """
    return metrics.agg(
        F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.sum("order_count").cast("bigint").alias("total_orders"),
    ).withColumn("avg_order_value", mean_of("total_revenue", "total_orders"))


def sliced_kpis(metrics: DataFrame, regions: Sequence[str] = (), categories: Sequence[str] = ()) -> DataFrame:
    """KPI card over the metric rows in the chosen regions and categories.

    An empty list does not filter its column; a null value never matches a
    non-empty list.
    """
    kept = metrics
    if regions:
        kept = kept.where(F.col("region").isin(list(regions)))
    if categories:
        kept = kept.where(F.col("product_category").isin(list(categories)))
    return kpi_summary(kept)


def daily_trend(metrics: DataFrame) -> DataFrame:
    """Daily revenue and summed group order counts, oldest day first."""
    return (
        metrics.groupBy("event_date")
        .agg(
            F.sum("total_revenue").cast("decimal(38,2)").alias("daily_revenue"),
            F.sum("order_count").cast("bigint").alias("daily_orders"),
        )
        .orderBy("event_date")
    )


def monthly_revenue_trend(metrics: DataFrame) -> DataFrame:
    """Revenue and summed group order counts per calendar month, oldest first."""
    return (
        metrics.groupBy(F.trunc("event_date", "month").alias("month_start"))
        .agg(
            F.sum("total_revenue").cast("decimal(38,2)").alias("month_revenue"),
            F.sum("order_count").cast("bigint").alias("month_orders"),
        )
        .orderBy("month_start")
    )


def revenue_by_region(metrics: DataFrame) -> DataFrame:
    """Total revenue per region as stored; null region is one row."""
    return metrics.groupBy("region").agg(F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue"))


def revenue_by_product(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue and distinct orders per sku and per catalog category, in one result.

    Both levels come from one scan: the catalog is joined on exact sku (a left
    join, so unknown skus give a null category) and one grouping-sets
    aggregation produces the two levels.
    """
    cat = catalog.select("product_sku", F.col("category").alias("_category"))
    joined = valid_sales_lines(lines).select("order_id", "product_sku", "amount").join(
        cat, "product_sku", "left"
    )
    agg = joined.groupingSets(
        [["product_sku"], ["_category"]], "product_sku", "_category"
    ).agg(
        F.sum("amount").alias("total_revenue"),
        F.count_distinct("order_id").alias("order_count"),
        F.grouping("product_sku").alias("_g_sku"),
    )
    return agg.select(
        F.when(F.col("_g_sku") == 0, F.lit("sku")).otherwise(F.lit("category")).alias("level"),
        F.when(F.col("_g_sku") == 0, F.col("product_sku")).otherwise(F.col("_category")).alias("product_key"),
        F.col("total_revenue").cast("decimal(28,2)").alias("total_revenue"),
        F.col("order_count").cast("bigint").alias("order_count"),
    )


def drill_down_metrics(lines: DataFrame, levels: Sequence[str] = DASHBOARD_KEYS[1:] + DASHBOARD_KEYS[:1]) -> DataFrame:
    """Metrics at every drill level from the grand total down to the full key.

    ``grouping_level`` is the number of leading ``levels`` grouped (0 is the
    grand total).  Distinct orders are counted per group, so an order spanning
    groups counts once at each coarser level.

    Lines are first summed per order and full key.  At each level an order is
    then counted on the first of its rows in the group only, so that all levels
    are sums over the full keys and no order is shuffled once per level.
    """
    levels = list(levels)
    orders = (
        valid_sales_lines(lines)
        .groupBy(F.col("order_id").alias("_order"), *levels)
        .agg(F.sum("amount").alias("_revenue"), F.count(F.lit(1)).alias("_rows"))
    )
    counts = {
        f"_orders_{n}": F.row_number().over(Window.partitionBy("_order", *levels[:n]).orderBy(*levels[n:])) == 1
        for n in range(len(levels))
    } | {f"_orders_{len(levels)}": F.lit(True)}
    sums = [F.sum(c).alias(c) for c in ("_revenue", "_rows", *counts)]
    finest = orders.withColumns({c: first.cast("bigint") for c, first in counts.items()}).groupBy(*levels).agg(*sums)
    level = (F.lit(len(levels)) - F.bit_count(F.grouping_id(*levels))).cast("int")
    return finest.rollup(*levels).agg(*sums, level.alias("grouping_level")).select(
        "grouping_level",
        *levels,
        F.get(F.array(*counts), "grouping_level").alias("order_count"),
        F.col("_revenue").cast("decimal(28,2)").alias("total_revenue"),
        mean_of("_revenue", "_rows").alias("avg_line_amount"),
    )


def approx_daily_distinct_orders(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct orders per day.

    The sketch is a fixed-size buffer per day merged map-side, so the cost does
    not grow with the number of orders; ``rsd`` is the relative standard error.
    """
    return valid_sales_lines(lines).groupBy("event_date").agg(
        F.approx_count_distinct("order_id", rsd).cast("bigint").alias("approx_orders")
    )


def approx_order_value_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of order value per day (rank error ``1/accuracy``).

    Order values are exact sums per (day, order) first; the per-day quantile
    sketch then returns values that occur in the data.
    """
    orders = (
        valid_sales_lines(lines)
        .groupBy("event_date", "order_id")
        .agg(F.sum("amount").cast("double").alias("value"))
    )
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return orders.groupBy("event_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("_q")
    ).select(
        "event_date",
        "orders",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def mart_daily_sales(curated: DataFrame) -> DataFrame:
    """Per event date (nulls as one group): distinct non-null orders, exact total,
    and total divided by the number of non-null amounts."""
    return curated.groupBy("event_date").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_sales"),
        F.count("amount").alias("_n"),
    ).select("event_date", "order_count", "total_sales", mean_of("total_sales", "_n").alias("avg_order_value"))


def daily_sales(silver: DataFrame) -> DataFrame:
    """Gold aggregate over double amounts: distinct orders, total and mean per day.

    Null dates form one group; negative amounts count as they are.
    """
    return silver.groupBy("event_date").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("amount").alias("total_sales"),
        F.avg("amount").alias("avg_order_value"),
    )


def rows_by_day(df: DataFrame, column: str = "event_date", name: str = "staged_rows") -> DataFrame:
    """Row count per date, newest first with the null-date row first."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(column).desc_nulls_first())
