"""Status changes and fulfilment figures on order versions made up for the tests."""

import datetime as dt

import pytest

from ordertide.plans.lifecycle import fulfilment_kpis, order_status_transitions

SCHEMA = "version_id bigint, order_id bigint, status string, created_at timestamp, updated_at timestamp"


def t(day, hour=0):
    return dt.datetime(2025, 1, day, hour, tzinfo=dt.timezone.utc)


@pytest.fixture()
def versions(spark):
    return spark.createDataFrame(
        [
            (1, 1, "pending", t(1), t(1)),
            (3, 1, " Shipped", t(1), t(1, 6)),
            (2, 1, "PAID ", t(1), t(1, 6)),  # same time as the version above, committed before it
            (4, 1, "delivered", t(1), t(2)),
            (5, 2, None, t(1), t(1, 1)),
            (6, 2, None, t(1), t(1, 2)),
            (7, 2, "shipped", t(1), t(1, 10)),
            (8, 2, "shipped", t(1), t(1, 20)),
            (9, 3, "paid", t(2), t(2)),
            (10, 3, None, t(2), t(3)),
            (11, None, "paid", t(2), t(2)),
            (12, None, "refunded", t(2), t(3)),
        ],
        SCHEMA,
    )


def test_changes_between_consecutive_versions(versions):
    rows = {tuple(r) for r in order_status_transitions(versions).collect()}
    assert rows == {
        ("PENDING", "PAID", 1), ("PAID", "SHIPPED", 1), ("SHIPPED", "DELIVERED", 1), (None, "SHIPPED", 1), ("PAID", None, 1),
    }


def test_fulfilment_by_day_of_creation(versions):
    rows = [tuple(r) for r in fulfilment_kpis(versions.union(versions)).orderBy("order_date").collect()]
    assert rows == [
        (dt.date(2025, 1, 1), 2, 2, 1, 0, 0, 8.0, 24.0),
        (dt.date(2025, 1, 2), 1, 0, 0, 0, 0, None, None),
    ]


def test_no_versions(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert order_status_transitions(none).count() == fulfilment_kpis(none).count() == 0
