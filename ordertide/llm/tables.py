"""DataFrame helpers of the corpus operators: safe column names, written tables, running totals."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.session import fresh_dir


#: Bytes of an Arrow batch, unless the session has a lower bound.
BATCH_BYTES = 4 << 20


def bound_batches(df: DataFrame) -> DataFrame:
    """Bound the session's Arrow batches by bytes, as texts differ too much in length to count rows."""
    conf = df.sparkSession.conf
    now = conf.get("spark.sql.execution.arrow.maxBytesPerBatch").removesuffix("b")
    if not now.isdigit() or not 0 < int(now) <= BATCH_BYTES:
        conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def pack(df: DataFrame, **keys: Column) -> DataFrame:
    """Hold each input row whole in one struct ``row``, beside the given working columns.

    Operators compute on the working columns only, so no input column can clash with them.
    """
    return df.select(F.struct("*").alias("row"), *[c.alias(name) for name, c in keys.items()])


def unpack(df: DataFrame, **outputs: Column) -> DataFrame:
    """Give back the columns held in ``row`` plus ``outputs``, which replace columns of the same name."""
    new = {name.lower() for name in outputs}
    kept = [f for f in df.schema["row"].dataType.names if f.lower() not in new]
    return df.select(
        *[F.col("row").getField(f).alias(f) for f in kept],
        *[c.alias(name) for name, c in outputs.items()],
    )


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share, and read it back.

    Later steps then start from files: a lost executor costs only its own tasks, and each step sees
    the same rows.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_running_totals(
    df: DataFrame, values: Sequence[str], order: Sequence[str], group: str | None = None
) -> DataFrame:
    """Add ``{value}_before`` for each value column: its sum over the earlier rows of the group.

    Rows are range-partitioned by group and order, so a group of any size is spread over many tasks;
    only one row of sums per task and group passes through the window over tasks.  ``order`` should
    tell rows apart (rows with equal order keys share a task); ``group`` must not be null.
    """
    keys = [group] if group else []
    placed = written(
        df.repartitionByRange(*keys, *order).withColumn("task", F.spark_partition_id()), "running-totals"
    )
    sums = placed.groupBy("task", *keys).agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy(*keys).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        "task", *keys, *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"{v}_start") for v in values]
    )
    within = Window.partitionBy("task", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.join(starts, ["task", *keys]).select(
        *df.columns,
        *[
            (F.col(f"{v}_start") + F.coalesce(F.sum(v).over(within), F.lit(0))).alias(f"{v}_before")
            for v in values
        ],
    )


def map_texts(
    df: DataFrame,
    text_column: str,
    outputs: str,
    measure: Callable[[pa.Array], list],
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add columns that ``measure`` computes from a text column, one Arrow batch at a time.

    ``outputs`` is their schema, such as ``"n_words long, kept boolean"``; they replace columns of the
    same name.  ``carry`` names the input columns to return beside them (default: all), so that a
    caller who needs no text back doesn't pay for its return.
    """
    added = StructType.fromDDL(outputs)
    new = {f.name.lower() for f in added}
    kept = [c for c in (df.columns if carry is None else carry) if c.lower() not in new]
    names = [f"c{i}" for i in range(len(kept))]
    working = df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(kept, names)], F.col(f"`{text_column}`").alias("text"))
    schema = StructType(working.schema.fields[:-1] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[n] for n in names] + [pa.array(x) for x in measure(batch["text"])]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return bound_batches(working).mapInArrow(run, schema).toDF(*kept, *added.names)
