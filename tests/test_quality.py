"""Quality checks: one-pass totals, ordering and the first failure (rows made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordertide.operators.quality import QualityGateError, enforce, enforce_totals, key_check_totals, key_checks

CHECKS = (("null_ids", "null_key"), ("no_dates", "null_date"), ("negatives", "negative_amount"),
          ("repeats", "duplicate_key"), ("today", "rows_today"))
D = dt.date(2025, 1, 1)


def frame(spark):
    return spark.createDataFrame(
        [("a", 1.0, D), ("a", -2.0, D), ("b", None, None), (None, 3.0, D), (None, 4.0, None), ("c", 0.0, D)],
        "k string, amount double, d date",
    )


def test_checks_in_order_with_counts(spark):
    rows = key_checks(frame(spark), "k", CHECKS, amount="amount", date_column="d", today=D).collect()
    assert [(r.check, r.observed, r.passed) for r in rows] == [
        ("null_ids", 2, False), ("no_dates", 2, False), ("negatives", 1, False), ("repeats", 2, False),
        ("today", 4, True)]
    with pytest.raises(QualityGateError) as err:
        enforce(key_checks(frame(spark), "k", CHECKS, amount="amount", date_column="d", today=D))
    assert (err.value.check, err.value.observed) == ("null_ids", 2)


def test_totals_carry_extra_figures_from_the_same_pass(spark):
    extra = {"rows": (F.count(F.lit(1)), F.sum), "top": (F.max("amount"), F.max)}
    totals = key_check_totals(frame(spark), "k", CHECKS[2:4], amount="amount", extra=extra).first()
    assert (totals["rows"], totals["top"]) == (6, 4.0)
    with pytest.raises(QualityGateError) as err:
        enforce_totals(totals, CHECKS[2:4])
    assert err.value.check == "negatives"


def test_all_checks_pass_on_clean_rows(spark):
    clean = spark.createDataFrame([("a", 1.0, D), ("b", 0.0, D)], "k string, amount double, d date")
    rows = enforce(key_checks(clean, "k", CHECKS, amount="amount", date_column="d", today=D))
    assert all(passed for _, _, passed in rows)
