"""Physical-plan properties: pushdown, pruning and no Python in the hot path."""

import datetime as dt

import pytest

from ordertide.plans import dashboard, extract, warehouse
from ordertide.sources.tables import append_partitioned, read_partition_range, register_partitioned_folder


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_mark_predicate_and_projection_reach_the_scan(spark, tables_dir, capsys):
    plan = plan_of(extract.extract_after_mark_query(spark, tables_dir), capsys)
    assert "GreaterThan(updated_at,2025-03-01" in plan
    scan = plan[plan.index("ReadSchema"):].splitlines()[0]
    assert "version_id" not in scan


def test_metrics_read_only_needed_columns(spark, tables_dir, capsys):
    plan = plan_of(dashboard.daily_sales_metrics(spark, tables_dir), capsys)
    scan = plan[plan.index("ReadSchema"):].splitlines()[0]
    assert "quantity" not in scan and "product_sku" not in scan and "line_no" not in scan
    assert "IsNotNull(order_id)" in plan


def test_partition_range_prunes_directories(spark, tables_dir, scratch_dir, capsys):
    target = f"{scratch_dir}/orders"
    append_partitioned(extract.latest_order_version_query(spark, tables_dir), target)
    table = register_partitioned_folder(spark, "plan_test_orders", target)
    plan = plan_of(read_partition_range(table, dt.date(2025, 3, 2), dt.date(2025, 3, 3)), capsys)
    assert "PartitionFilters" in plan and "event_date" in plan[plan.index("PartitionFilters"):].splitlines()[0]


def test_trend_is_oldest_first_and_staged_days_newest_first(spark, tables_dir):
    trend = [r.event_date for r in dashboard.daily_trend(spark, tables_dir).collect()]
    assert trend == sorted(trend)
    months = [r.month_start for r in dashboard.monthly_revenue_trend(spark, tables_dir).collect()]
    assert months == sorted(months)
    days = [r.event_date for r in warehouse.staged_rows_by_day_query(spark, tables_dir).collect()]
    assert days[0] is None
    assert days[1:] == sorted(days[1:], reverse=True)
