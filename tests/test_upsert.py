"""Latest-wins upsert cases on a small target and staging history built here (emails made up)."""

import datetime as dt

from ordertide.operators.upsert import merge_insert, merge_update, merge_upsert
from ordertide.plans.warehouse import latest_staged_per_order

NOW = dt.datetime(2025, 4, 15)
T1 = dt.datetime(2025, 1, 1, 8)
T2 = dt.datetime(2025, 1, 2, 8)
OLD = dt.datetime(2024, 12, 1)
STAGED = ("order_id string, customer_email string, amount double, event_ts timestamp_ntz, event_date date, "
          "source_file string, loaded_at timestamp_ntz")
TARGET = ("order_id string, customer_email string, amount decimal(18,2), event_ts timestamp_ntz, event_date date, "
          "source_file string, created_at timestamp_ntz, updated_at timestamp_ntz")


def d(day):
    return dt.date(2025, 1, day)


def ts(day, hour=0):
    return dt.datetime(2025, 1, day, hour)


def frames(spark):
    from decimal import Decimal

    target = spark.createDataFrame([
        ("a", "a@x", Decimal("10.00"), ts(1), d(1), "f0", OLD, OLD),
        ("b", "b@x", Decimal("20.00"), ts(1), d(1), "f0", OLD, OLD),
        ("d", "d@x", Decimal("5.00"), ts(1), d(1), "f0", OLD, OLD),
        ("e", "e@x", Decimal("6.00"), ts(1), d(1), "f0", OLD, OLD),
        (None, "n@x", Decimal("1.00"), ts(1), d(1), "f0", OLD, OLD),
    ], TARGET)
    staged = spark.createDataFrame([
        ("a", "a@x", 11.0, ts(1), d(1), "f1", T1),
        ("a", "a@x", 12.0, ts(1), d(1), "f2", T2),
        ("c", "c@x", 30.0, ts(3), d(3), "f1", T1),
        ("c", "c@x", -1.0, ts(3), d(3), "f2", T2),
        ("d", None, 7.0, ts(1), d(1), "f1", T1),
        ("e", "e@x", 8.0, ts(2), d(2), "f1", T1),
        ("f", "f@x", 0.0, None, None, "f1", T1),
        ("g", "g@x", 1.0, ts(4, 1), d(4), "f1", T1),
        ("g", "g@x", 2.0, ts(4, 2), d(4), "f1", T1),
        (None, "z@x", 5.0, ts(1), d(1), "f1", T1),
    ], STAGED)
    return target, latest_staged_per_order(staged)


def by_key(df):
    return {r.order_id: r for r in df.collect()}


def test_upsert_cases(spark):
    target, source = frames(spark)
    out = merge_upsert(target, source, NOW)
    rows = by_key(out)
    assert out.count() == 8
    assert float(rows["a"].amount) == 12.0 and rows["a"].created_at == OLD and rows["a"].updated_at == NOW
    assert rows["b"].updated_at == OLD and float(rows["b"].amount) == 20.0
    assert float(rows["c"].amount) == 30.0 and rows["c"].created_at == NOW
    assert rows["d"].customer_email is None
    assert rows["e"].event_date == d(2)
    assert float(rows["f"].amount) == 0.0 and rows["f"].event_date is None
    assert float(rows["g"].amount) == 2.0
    assert rows[None].customer_email == "n@x"
    again = merge_upsert(target, source, NOW)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, out.collect()), key=str)


def test_branches(spark):
    target, source = frames(spark)
    upd = by_key(merge_update(target, source, NOW))
    assert set(upd) == {"a", "b", "d", "e", None}
    assert float(upd["a"].amount) == 12.0
    ins = merge_insert(target, source, NOW)
    rows = by_key(ins)
    assert set(rows) == {"a", "b", "c", "d", "e", "f", "g", None}
    assert float(rows["a"].amount) == 10.0 and rows["c"].created_at == NOW


def test_half_up_narrowing(spark):
    target, _ = frames(spark)
    src = spark.createDataFrame([("h", None, 1.005, None, None, "f", T1)], STAGED)
    rows = by_key(merge_upsert(target, src, NOW))
    assert str(rows["h"].amount) == "1.01"
