"""Star schema, enrichment and calendar on small rows built here."""

import datetime as dt
from decimal import Decimal

from ordertide.operators import dimensional
from ordertide.plans.dashboard import build_star_schema

LINES = ("order_id string, line_no int, event_date date, region string, product_sku string, "
         "product_category string, quantity int, amount decimal(18,2)")


def lines(spark):
    return spark.createDataFrame([
        ("o1", 1, dt.date(2025, 1, 3), " US-West ", "S1", "Toys", 1, Decimal("1.00")),
        ("o1", 1, dt.date(2025, 1, 3), " US-West ", "S1", "Toys", 1, Decimal("1.00")),
        ("o2", 1, None, None, "S9", None, 2, None),
        ("o3", 2, dt.date(2025, 1, 6), "ca-east", "S2", "Home", 3, Decimal("-2.50")),
    ], LINES)


def test_enrichment_keeps_every_row(spark):
    catalog = spark.createDataFrame([("S1", "Toys", "Blocks"), ("S2", "Home", None)],
                                    "product_sku string, category string, subcategory string")
    regions = spark.createDataFrame([("us-west", "West", "US"), ("ca-east", "Canada East", "CA")],
                                    "region_code string, region_name string, country string")
    out = dimensional.enrich_sales(lines(spark), catalog, regions).collect()
    assert len(out) == 4
    assert [(r.category, r.region_name) for r in out if r.order_id == "o1"] == [("Toys", "West")] * 2
    assert [(r.category, r.region_name) for r in out if r.order_id == "o2"] == [(None, None)]


def test_star_schema_dimensions(spark, scratch_dir):
    star = build_star_schema(lines(spark), scratch_dir)
    assert star.fact.count() == 4
    products = {r.product_sku: r.product_category for r in spark.read.parquet(star.product_path).collect()}
    assert products == {"S1": "Toys", "S2": "Home", "S9": None}
    assert sorted(r.region for r in spark.read.parquet(star.region_path).collect()) == [" US-West ", "ca-east"]
    days = [r.date_key for r in spark.read.parquet(star.date_path).orderBy("date_key").collect()]
    assert days == [dt.date(2025, 1, d) for d in range(3, 7)]


def test_calendar_attributes_and_empty_input(spark):
    cal = {r.date_key: r for r in dimensional.date_dimension(lines(spark)).collect()}
    sat = cal[dt.date(2025, 1, 4)]
    assert (sat.day_of_week, sat.is_weekend, sat.month_start) == (6, True, dt.date(2025, 1, 1))
    assert cal[dt.date(2025, 1, 6)].day_of_week == 1
    empty = spark.createDataFrame([], LINES)
    assert dimensional.date_dimension(empty).count() == 0
