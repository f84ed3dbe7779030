"""Column expressions give the same answer whatever the session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordertide.functions.columns import (
    parse_instant,
    parse_json_value,
    parse_wallclock,
    text_to_double,
    utc_date,
    utc_wallclock,
)

TEXTS = ["2025-03-03", "2025-02-17 21:42:59", "2025-02-17T21:42:59.123", "2025-01-13T18:34:32Z",
         "2025-02-14T06:54:12-05:00", "2025-03-31T23:30:00+0530", "n/a", "1736000000", " 2025-03-03 "]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_instant_and_wallclock_parsing_ignore_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
        rows = df.select(
            F.unix_micros(parse_instant("t")).alias("us"),
            utc_date(parse_instant("t")).alias("d"),
            F.date_format(parse_wallclock("t"), "yyyy-MM-dd HH:mm:ss.SSS").alias("wall"),
            F.date_format(utc_wallclock(parse_instant("t")), "yyyy-MM-dd HH:mm:ss").alias("utc_wall"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    instants = [None if r.us is None else epoch + dt.timedelta(microseconds=r.us) for r in rows]
    utc = dt.timezone.utc
    assert instants[0] == dt.datetime(2025, 3, 3, tzinfo=utc)
    assert instants[1] == dt.datetime(2025, 2, 17, 21, 42, 59, tzinfo=utc)
    assert instants[2] == dt.datetime(2025, 2, 17, 21, 42, 59, 123000, tzinfo=utc)
    assert instants[3] == dt.datetime(2025, 1, 13, 18, 34, 32, tzinfo=utc)
    assert instants[4] == dt.datetime(2025, 2, 14, 11, 54, 12, tzinfo=utc)
    assert instants[5] == dt.datetime(2025, 3, 31, 18, 0, tzinfo=utc)
    assert instants[6] is None and instants[7] is None
    assert instants[8] == dt.datetime(2025, 3, 3, tzinfo=utc)
    assert rows[4].d == dt.date(2025, 2, 14) and rows[5].d == dt.date(2025, 3, 31)
    assert rows[4].wall == "2025-02-14 06:54:12.000"
    assert rows[4].utc_wall == "2025-02-14 11:54:12"


def test_json_value_rejects_trailing_text_and_repeated_keys(spark):
    texts = ['{"a": 1}', '{"a": 1} x', '{"a": 1, "a": 2}', "[1, 2]", "[1] ]x", '"s"', "12", "12 13", "true", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ok = [r.ok for r in df.select(parse_json_value("t").isNotNull().alias("ok")).collect()]
    assert ok == [True, False, False, True, False, True, True, False, True, False]


def test_json_value_rejects_second_values(spark):
    texts = ['{"a": 1} {"b": 2}', '{"a": 1},{"b": 2}', '"s" "t"', "1] [2", '[{"a": 1}] [2]', "null", " [] "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ok = [r.ok for r in df.select(parse_json_value("t").isNotNull().alias("ok")).collect()]
    assert ok == [False, False, False, False, False, True, True]


def test_json_value_rejects_text_that_closes_the_array(spark):
    texts = ['{"a":1}] {"b":2}', '{"a":1},0] {"b":2}', "1]", "1,2", '{"a":1}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ok = [r.ok for r in df.select(parse_json_value("t").isNotNull().alias("ok")).collect()]
    assert ok == [False, False, False, False, True]


def test_times_need_a_full_date(spark):
    df = spark.createDataFrame([("12:30:00",), ("2025",), ("2025-03",), ("T10:00",), ("2025-03-04 05:06:07",)], "t string")
    rows = df.select(parse_instant("t").alias("i"), parse_wallclock("t").alias("w")).collect()
    assert [(r.i is None, r.w is None) for r in rows] == [(True, True)] * 4 + [(False, False)]


def test_numbers_need_decimal_or_exponent_form(spark):
    texts = ["12.5d", "0x1p3", "1f", "NaN", "1,000", "", " -3.50 ", "+.5", "2.", "1e3", "1E-2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(text_to_double("t").alias("n")).collect()]
    assert got == [None] * 6 + [-3.5, 0.5, 2.0, 1000.0, 0.01]
