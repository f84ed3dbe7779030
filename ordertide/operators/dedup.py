"""One row per key.

Both operators are aggregations, not windows: Spark combines rows map-side
before the shuffle, so a key holding a large share of all rows (a replayed
load-test order, a house account) is reduced inside each task instead of being
funnelled whole into one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep, per key, the row that is greatest by ``order_by`` (each descending, nulls last).

    Equivalent to ``row_number() over (partition by keys order by ... desc
    nulls last) = 1``, computed with ``max_by`` over a struct of the ordering
    columns.  Give a total order to make ties deterministic.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    best = F.max_by(F.struct(*payload), order).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload]).select(
        *df.columns
    )


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key (``dropDuplicates``, combined map-side)."""
    return df.dropDuplicates(list(keys))
