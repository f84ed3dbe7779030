"""Stored summaries that answer distinct counts for any slice or period without the rows they came from.

A summary is a HyperLogLog sketch of some kilobytes, whatever it counts.  Sketches of different days, regions or
products merge without loss, which distinct counts themselves never do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sketches have 2**SKETCH_BITS registers: a relative standard error below 1 %, and 16 KB at most.
SKETCH_BITS = 14


def distinct_summaries(rows: DataFrame, by: Sequence[str | Column], value: str) -> DataFrame:
    """One sketch of the different ``value`` for each combination of ``by``."""
    return rows.groupBy(*by).agg(F.hll_sketch_agg(value, SKETCH_BITS).alias("sketch"))


def estimated_distinct(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimated distinct values for each combination of ``by``, from stored summaries of finer ones."""
    return summaries.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"))


def rolling_distinct(summaries: DataFrame, day: str, periods: dict[str, int]) -> DataFrame:
    """Estimated distinct values in the last days up to every day, quiet days included.

    ``summaries`` has one sketch a day; ``periods`` names the output columns with their numbers of days.
    """
    longest = max(periods.values())
    span = summaries.agg(F.min(day).alias("first"), F.max(day).alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("_at"))
    reach = summaries.select("sketch", F.posexplode(F.sequence(F.col(day), F.date_add(day, longest - 1))).alias("_age", "_at"))
    merged = [F.hll_union_agg(F.when(F.col("_age") < days, F.col("sketch"))).alias(name) for name, days in periods.items()]
    found = calendar.join(reach, "_at", "left").groupBy("_at").agg(*merged)
    estimate = lambda name: F.coalesce(F.hll_sketch_estimate(name), F.lit(0)).alias(name)
    return found.select(F.col("_at").alias(day), *map(estimate, periods))
