"""Data-quality checks and the gate that stops a job at the first failure.

Each check is an aggregate; a gate evaluates several checks in one pass over
the data (a per-key partial aggregation, then a global one) and returns a
small ``(check, observed, passed)`` frame.  Only those few rows ever reach the
driver, when :func:`enforce` decides whether the job may continue.
"""

from __future__ import annotations

import datetime as dt
import warnings
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


class QualityGateError(RuntimeError):
    """Raised when a quality check fails; names the check and its count."""

    def __init__(self, check: str, observed: int):
        super().__init__(f"quality check failed: {check} = {observed}")
        self.check = check
        self.observed = observed


def null_count(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row: rows where ``column`` is null, and whether that is zero."""
    n = F.count_if(F.col(column).isNull()).cast("bigint")
    return df.agg(n.alias(name)).withColumn("passed", F.col(name) == 0)


def negative_count(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row: rows where ``column < 0`` (nulls are not violations)."""
    n = F.count_if(F.col(column) < 0).cast("bigint")
    return df.agg(n.alias(name)).withColumn("passed", F.col(name) == 0)


def rows_on_date_count(df: DataFrame, column: str, day: dt.date, name: str) -> DataFrame:
    """One row: rows dated ``day``; passes when there is at least one."""
    n = F.count_if(F.col(column) == F.lit(day)).cast("bigint")
    return df.agg(n.alias(name)).withColumn("passed", F.col(name) > 0)


def list_duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "duplicate_count") -> DataFrame:
    """Every key value held by more than one row, with its row count.

    Null keys form one group.  The count is a partial (map-side) aggregation,
    so a hot key is combined before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def duplicate_key_count(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """One row: number of key values (null counting as one) held by several rows."""
    n = list_duplicate_keys(df, keys).agg(F.count(F.lit(1)).cast("bigint").alias(name))
    return n.withColumn("passed", F.col(name) == 0)


def _check_rows(totals: DataFrame, checks: Sequence[tuple[str, str]]) -> DataFrame:
    """Turn one row of totals into ordered ``(check, observed, passed)`` rows."""
    entries = []
    for i, (name, rule) in enumerate(checks):
        observed = F.col(name).cast("bigint")
        passed = observed > 0 if rule == "positive" else observed == 0
        entries.append(F.struct(F.lit(i).alias("i"), F.lit(name).alias("check"),
                                observed.alias("observed"), passed.alias("passed")))
    return (
        totals.select(F.explode(F.array(*entries)).alias("c"))
        .select("c.i", "c.check", "c.observed", "c.passed")
        .orderBy("i")
        .drop("i")
    )


def key_check_totals(
    df: DataFrame,
    key: str,
    checks: Sequence[tuple[str, str]],
    *,
    amount: str | None = None,
    date_column: str | None = None,
    today: dt.date | None = None,
    extra: dict[str, tuple[Column, Callable[[Column], Column]]] | None = None,
) -> DataFrame:
    """One row with the observed count of each named check, plus ``extra`` totals.

    Supported check kinds (``(name, kind)``): ``null_key``, ``null_date``,
    ``negative_amount``, ``duplicate_key`` and ``rows_today``.  Everything is
    first aggregated per key (map-side combined), then totalled globally.
    ``extra`` maps a name to a per-key aggregate and the function that totals
    it, so a job can get other figures (row count, a maximum) from the same pass.
    """
    extra = extra or {}
    per_key_aggs: list[Column] = [F.count(F.lit(1)).alias("_n")]
    if date_column is not None:
        per_key_aggs.append(F.count_if(F.col(date_column).isNull()).alias("_null_date"))
        if today is not None:
            per_key_aggs.append(F.count_if(F.col(date_column) == F.lit(today)).alias("_today"))
    if amount is not None:
        per_key_aggs.append(F.count_if(F.col(amount) < 0).alias("_neg"))
    per_key_aggs += [agg.alias(f"_x_{name}") for name, (agg, _) in extra.items()]
    per_key = df.groupBy(key).agg(*per_key_aggs)

    totals: list[Column] = []
    for name, kind in checks:
        if kind == "null_key":
            total = F.sum(F.when(F.col(key).isNull(), F.col("_n")).otherwise(0))
        elif kind == "null_date":
            total = F.sum("_null_date")
        elif kind == "negative_amount":
            total = F.sum("_neg")
        elif kind == "duplicate_key":
            total = F.count_if(F.col("_n") > 1)
        elif kind == "rows_today":
            total = F.sum("_today")
        else:
            raise ValueError(f"unknown check kind {kind!r}")
        totals.append(F.coalesce(total, F.lit(0)).cast("bigint").alias(name))
    totals += [combine(F.col(f"_x_{name}")).alias(name) for name, (_, combine) in extra.items()]
    return per_key.agg(*totals)


def check_rule(kind: str) -> str:
    """``positive`` for checks that pass above zero, ``zero`` for those that pass at zero."""
    return "positive" if kind == "rows_today" else "zero"


def key_checks(
    df: DataFrame,
    key: str,
    checks: Sequence[tuple[str, str]],
    *,
    amount: str | None = None,
    date_column: str | None = None,
    today: dt.date | None = None,
) -> DataFrame:
    """Evaluate named checks in one pass; ``(check, observed, passed)`` rows in the given order."""
    totals = key_check_totals(df, key, checks, amount=amount, date_column=date_column, today=today)
    return _check_rows(totals, [(n, check_rule(kind)) for n, kind in checks])


def enforce_totals(totals: Row, checks: Sequence[tuple[str, str]]) -> list[tuple[str, int, bool]]:
    """Judge checks from an already collected totals row; raise on the first failure, in order."""
    rows = []
    for name, kind in checks:
        observed = int(totals[name])
        passed = observed > 0 if check_rule(kind) == "positive" else observed == 0
        rows.append((name, observed, passed))
    failure = first_failure(rows)
    if failure is not None:
        raise failure
    return rows


def collect_checks(check_rows: DataFrame) -> list[tuple[str, int, bool]]:
    """The (few) ``(check, observed, passed)`` rows, in order."""
    return [(r["check"], int(r["observed"]), bool(r["passed"])) for r in check_rows.collect()]


def first_failure(rows: Sequence[tuple[str, int, bool]]) -> QualityGateError | None:
    """The error for the first failing check, in order, or None when all pass."""
    for name, observed, passed in rows:
        if not passed:
            return QualityGateError(name, observed)
    return None


def enforce(check_rows: DataFrame) -> list[tuple[str, int, bool]]:
    """Collect the check rows and raise on the first failing one, in order."""
    rows = collect_checks(check_rows)
    failure = first_failure(rows)
    if failure is not None:
        raise failure
    return rows


def reported_gate(check_rows: DataFrame) -> DataFrame:
    """The check rows, run once; a warning gives the error of the first failing check.

    For reports on a gate: the job that writes behind it uses :func:`enforce`, which raises that error.
    """
    rows = collect_checks(check_rows)
    failure = first_failure(rows)
    if failure is not None:
        warnings.warn(str(failure), stacklevel=2)
    return check_rows.sparkSession.createDataFrame(rows, check_rows.schema)
