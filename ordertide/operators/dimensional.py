"""Star-schema helpers: dimensions on natural keys, enrichment, calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def sales_fact(lines: DataFrame) -> DataFrame:
    """The fact table: every input row, repeats kept, with its natural keys."""
    return lines.select("order_id", "line_no", "event_date", "region", "product_sku", "quantity", "amount")


def product_dimension(lines: DataFrame) -> DataFrame:
    """One row per distinct sku with the category recorded on its lines (null when unknown)."""
    return lines.groupBy("product_sku").agg(F.max("product_category").alias("product_category"))


def region_dimension(lines: DataFrame) -> DataFrame:
    """One row per distinct non-null region text as stored."""
    return lines.where(F.col("region").isNotNull()).select("region").distinct()


def date_dimension(df: DataFrame, column: str = "event_date") -> DataFrame:
    """Gap-free calendar from the smallest to the largest non-null date.

    The bounds come from one global aggregate; the calendar itself is generated
    by ``sequence``/``explode`` and is as long as the date span, not the data.
    """
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_key")
    )
    dow = (F.weekday("date_key") + 1).cast("int")
    return days.select(
        "date_key",
        F.year("date_key").alias("year"),
        F.month("date_key").alias("month"),
        F.dayofmonth("date_key").alias("day"),
        F.trunc("date_key", "month").alias("month_start"),
        dow.alias("day_of_week"),
        (dow >= 6).alias("is_weekend"),
    )


def enrich_sales(lines: DataFrame, catalog: DataFrame, regions: DataFrame) -> DataFrame:
    """Join line-level sales to the product catalog and the region map.

    Product attributes match on the exact sku; region attributes match on the
    region text trimmed and lower-cased.  Both are left joins, so every input
    row is kept once (the dimension keys are unique).  Spark broadcasts a
    dimension if its measured size allows that.
    """
    cat = catalog.select("product_sku", "category", "subcategory")
    reg = regions.select(F.col("region_code").alias("_region_key"), "region_name", "country")
    return (
        lines.withColumn("_region_key", F.lower(F.trim("region")))
        .join(cat, "product_sku", "left")
        .join(reg, "_region_key", "left")
        .select(
            "order_id", "line_no", "event_date", "region", "product_sku", "product_category",
            "quantity", "amount", "category", "subcategory", "region_name", "country",
        )
    )
