"""Row filters shared by the flows.

``where`` on plain comparisons, so Catalyst pushes them into Parquet scans
and JDBC queries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every listed column is non-null (NaN is kept, unlike ``na.drop``)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def keep_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows with ``column >= 0``; zero is kept, null is dropped."""
    return df.where(F.col(column) >= 0)


def rows_after_mark(df: DataFrame, cursor: str, after: dt.datetime) -> DataFrame:
    """Rows strictly past the high-water mark."""
    return df.where(F.col(cursor) > F.lit(after))


def rows_on_date(df: DataFrame, column: str, day: dt.date) -> DataFrame:
    """One day's rows; a null date never matches."""
    return df.where(F.col(column) == F.lit(day))


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, decided after ``df``'s own projections.

    A plain ``where`` on columns derived from VARIANT or JSON values is pushed
    by the optimizer below the projections that derive them, so every
    expression is evaluated twice (once to filter, once to output).  Emitting
    the kept rows through a generator evaluates them once.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    empty = F.array().cast(ArrayType(StructType(df.schema.fields)))
    return df.select(F.inline(F.when(condition, F.array(row)).otherwise(empty)))
