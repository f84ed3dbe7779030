"""Jobs over the sf0.001 tables against their checking SQL run in DuckDB."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from ordertide.plans import baskets, dashboard, extract, lifecycle, warehouse

TABLES = ("order_lines", "product_catalog", "region_map", "curated_sales", "source_orders")

CASES = [
    (dashboard.revenue_by_product, dashboard.REVENUE_BY_PRODUCT_SQL),
    (dashboard.drill_down_metrics, dashboard.DRILL_DOWN_METRICS_SQL),
    (dashboard.date_dimension, dashboard.DATE_DIMENSION_SQL),
    (dashboard.enrich_sales, dashboard.ENRICH_SALES_SQL),
    (dashboard.sales_star_schema, dashboard.SALES_STAR_SCHEMA_SQL),
    (warehouse.mart_daily_sales_query, warehouse.MART_DAILY_SALES_SQL),
    (warehouse.list_duplicate_keys_query, warehouse.LIST_DUPLICATE_KEYS_SQL),
    (warehouse.null_key_check_query, warehouse.NULL_KEY_CHECK_SQL),
    (warehouse.negative_amount_check_query, warehouse.NEGATIVE_AMOUNT_CHECK_SQL),
    (warehouse.duplicate_key_check_query, warehouse.DUPLICATE_KEY_CHECK_SQL),
    (warehouse.freshness_check_query, warehouse.FRESHNESS_CHECK_SQL),
    (warehouse.orders_on_date_query, warehouse.ORDERS_ON_DATE_SQL),
    (warehouse.warehouse_load_gate_query, warehouse.WAREHOUSE_LOAD_GATE_SQL),
    (extract.extract_after_mark_query, extract.EXTRACT_AFTER_MARK_SQL),
    (extract.clean_source_orders_query, extract.CLEAN_SOURCE_ORDERS_SQL),
    (extract.next_high_water_mark_query, extract.NEXT_HIGH_WATER_MARK_SQL),
    (extract.incremental_order_extract_query, extract.EXTRACT_RUN_SUMMARY_SQL),
    (baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (lifecycle.order_status_by_day_query, lifecycle.ORDER_STATUS_BY_DAY_SQL),
    (extract.extract_quality_gate_query, extract.EXTRACT_QUALITY_GATE_SQL),
]


def norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


def rows(values):
    return sorted((tuple(norm(v) for v in r) for r in values), key=key)


def duck_over(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck(tables_dir):
    return duck_over(tables_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_checking_sql(spark, tables_dir, duck, job, sql):
    got = rows(job(spark, tables_dir).collect())
    want = rows(duck.execute(sql).fetchall())
    assert got == want


ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.skipif(not os.path.isdir(ODD), reason="no odd-rows copy of the tables")
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_checking_sql_on_odd_rows(spark, job, sql):
    got = rows(job(spark, ODD).collect())
    want = rows(duck_over(ODD).execute(sql).fetchall())
    assert got == want
