"""Dashboard jobs over line-level sales (``order_lines``).

Each public function taking ``(spark, tables_dir)`` reads the tables in that
folder and returns the result DataFrame of one dashboard dataset.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import dimensional, metrics
from ordertide.session import fresh_dir, load
from ordertide.sources.tables import publish_view, write_table

# Slicer selection used by the table-level KPI slice: two regions and two
# categories as they are stored in order_lines.
DEFAULT_SLICE_REGIONS = ("us-west", "us-east")
DEFAULT_SLICE_CATEGORIES = ("Electronics", "Home & Kitchen")


class Dashboard(NamedTuple):
    metrics: DataFrame
    kpi: DataFrame
    trend: DataFrame


def run_dashboard(lines: DataFrame, view_prefix: str = "") -> Dashboard:
    """Publish the metrics as a view and derive the KPI card and daily trend from it."""
    m = publish_view(metrics.daily_sales_metrics(lines), f"{view_prefix}daily_sales_metrics")
    kpi = publish_view(metrics.kpi_summary(m), f"{view_prefix}kpi_summary")
    trend = publish_view(metrics.daily_trend(m), f"{view_prefix}daily_trend")
    return Dashboard(m, kpi, trend)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "order_lines")


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_dashboard(_lines(spark, tables_dir)).trend


def daily_sales_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_sales_metrics(_lines(spark, tables_dir))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.kpi_summary(metrics.daily_sales_metrics(_lines(spark, tables_dir)))


def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.daily_trend(metrics.daily_sales_metrics(_lines(spark, tables_dir)))


def revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.revenue_by_region(metrics.daily_sales_metrics(_lines(spark, tables_dir)))


def monthly_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.monthly_revenue_trend(metrics.daily_sales_metrics(_lines(spark, tables_dir)))


def sliced_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = metrics.daily_sales_metrics(_lines(spark, tables_dir))
    return metrics.sliced_kpis(m, DEFAULT_SLICE_REGIONS, DEFAULT_SLICE_CATEGORIES)


def revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.revenue_by_product(_lines(spark, tables_dir), load(spark, tables_dir, "product_catalog"))


def drill_down_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.drill_down_metrics(_lines(spark, tables_dir))


def approx_daily_distinct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_daily_distinct_orders(_lines(spark, tables_dir))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_order_value_quantiles(_lines(spark, tables_dir))


def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensional.date_dimension(_lines(spark, tables_dir))


def enrich_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensional.enrich_sales(
        _lines(spark, tables_dir),
        load(spark, tables_dir, "product_catalog"),
        load(spark, tables_dir, "region_map"),
    )


class StarSchema(NamedTuple):
    fact: DataFrame
    product_path: str
    region_path: str
    date_path: str


def build_star_schema(lines: DataFrame, out_dir: str) -> StarSchema:
    """Write product, region and date dimensions under ``out_dir``; return the fact."""
    paths = {k: f"{out_dir}/{k}_dim" for k in ("product", "region", "date")}
    write_table(dimensional.product_dimension(lines), paths["product"])
    write_table(dimensional.region_dimension(lines), paths["region"])
    write_table(dimensional.date_dimension(lines), paths["date"])
    return StarSchema(dimensional.sales_fact(lines), paths["product"], paths["region"], paths["date"])


def sales_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_star_schema(_lines(spark, tables_dir), fresh_dir(spark, "star")).fact


# Checking SQL (DuckDB or Spark) over the tables registered as views under their
# names; tests compare the jobs above with these statements.
REVENUE_BY_PRODUCT_SQL = """
WITH v AS (
  SELECT l.order_id, l.product_sku, l.amount, c.category
  FROM order_lines l LEFT JOIN product_catalog c ON l.product_sku = c.product_sku
  WHERE l.order_id IS NOT NULL AND l.event_date IS NOT NULL AND l.amount IS NOT NULL
)
SELECT 'sku' AS level, product_sku AS product_key, CAST(SUM(amount) AS DECIMAL(28,2)) AS total_revenue,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count
FROM v GROUP BY product_sku
UNION ALL
SELECT 'category', category, CAST(SUM(amount) AS DECIMAL(28,2)), CAST(COUNT(DISTINCT order_id) AS BIGINT)
FROM v GROUP BY category"""

DRILL_DOWN_METRICS_SQL = """
WITH v AS (
  SELECT * FROM order_lines
  WHERE order_id IS NOT NULL AND event_date IS NOT NULL AND amount IS NOT NULL
)
SELECT 0 AS grouping_level, CAST(NULL AS VARCHAR) AS region, CAST(NULL AS VARCHAR) AS product_category,
       CAST(NULL AS DATE) AS event_date, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS total_revenue, CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS avg_line_amount
FROM v
UNION ALL
SELECT 1, region, NULL, NULL, COUNT(DISTINCT order_id), SUM(amount), CAST(SUM(amount) AS DOUBLE) / COUNT(*)
FROM v GROUP BY region
UNION ALL
SELECT 2, region, product_category, NULL, COUNT(DISTINCT order_id), SUM(amount),
       CAST(SUM(amount) AS DOUBLE) / COUNT(*)
FROM v GROUP BY region, product_category
UNION ALL
SELECT 3, region, product_category, event_date, COUNT(DISTINCT order_id), SUM(amount),
       CAST(SUM(amount) AS DOUBLE) / COUNT(*)
FROM v GROUP BY region, product_category, event_date"""

DATE_DIMENSION_SQL = """
WITH b AS (SELECT MIN(event_date) AS lo, MAX(event_date) AS hi FROM order_lines),
d AS (SELECT CAST(g.d AS DATE) AS date_key
      FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
      WHERE b.lo IS NOT NULL)
SELECT date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month,
       CAST(day(date_key) AS INTEGER) AS day, CAST(date_trunc('month', date_key) AS DATE) AS month_start,
       CAST(isodow(date_key) AS INTEGER) AS day_of_week, isodow(date_key) >= 6 AS is_weekend
FROM d"""

ENRICH_SALES_SQL = """
SELECT l.order_id, l.line_no, l.event_date, l.region, l.product_sku, l.product_category, l.quantity, l.amount,
       c.category, c.subcategory, r.region_name, r.country
FROM order_lines l
LEFT JOIN product_catalog c ON l.product_sku = c.product_sku
LEFT JOIN region_map r ON lower(trim(l.region)) = r.region_code"""

SALES_STAR_SCHEMA_SQL = """
SELECT order_id, line_no, event_date, region, product_sku, quantity, amount FROM order_lines"""
