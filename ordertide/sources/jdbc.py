"""Incremental reads from a relational source over JDBC."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_incremental(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str],
    cursor: str,
    after: dt.datetime,
    properties: Mapping[str, str] | None = None,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Rows of ``table`` whose ``cursor`` is strictly after the high-water mark.

    The projection and the ``cursor > after`` predicate are pushed into the
    database query.  With a numeric ``partition_column`` and bounds, the read
    is split into ``num_partitions`` parallel range queries instead of one.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    return reader.load().select(*columns).where(F.col(cursor) > F.lit(after))
