"""Sharding along a Hilbert curve over several metadata columns.

Each column is cut into ranges of about equal row counts; the ranges span a grid whose cells a Hilbert
curve visits one neighbour after the other.  Runs of that order become shards of nearly equal size, so
each shard and file covers a small part of every column and readers can skip the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ordertide.llm.tables import pack, unpack, with_running_totals
from ordertide.session import load

#: Ranges a column: 2**BITS.  The grid has 2**(BITS * columns) cells and is built on the driver.
BITS = 4
SHARDS = 8


def curve_position(cell: Sequence[int], bits: int) -> int:
    """Position of a grid cell on the Hilbert curve through a cube of ``2**bits`` cells a side.

    Goes from the coarsest halving to the finest: each half-cube holds a turned copy of the curve, and
    the turn is undone on the finer bits before they are read (Skilling's transform).
    """
    axes = list(cell)
    for level in reversed(range(1, bits)):
        half, finer = 1 << level, (1 << level) - 1
        for i in range(len(axes)):
            if axes[i] & half:
                axes[0] ^= finer
            else:
                swap = (axes[0] ^ axes[i]) & finer
                axes[0] ^= swap
                axes[i] ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flip = 0
    for level in range(1, bits):
        if axes[-1] >> level & 1:
            flip ^= (1 << level) - 1
    position = 0
    for level in reversed(range(bits)):
        for axis in axes:
            position = position << 1 | ((axis ^ flip) >> level & 1)
    return position


def _sortable(df: DataFrame, name: str) -> Column:
    """The column itself if it is text, else a double that orders rows as the column does."""
    kind, column = df.schema[name].dataType, F.col(f"`{name}`")
    if isinstance(kind, StringType):
        return column
    return (column if isinstance(kind, NumericType) else F.unix_micros(column.cast("timestamp"))).cast("double")


def _text_places(df: DataFrame, name: str) -> DataFrame:
    """(text, place) for each value of a text column: how many rows have a lower one."""
    counts = df.where(F.col(f"`{name}`").isNotNull()).groupBy(F.col(f"`{name}`").alias("text")).agg(F.count("*").alias("rows"))
    return with_running_totals(counts, ["rows"], ["text"]).select("text", F.col("rows_before").cast("double").alias("place"))


def shard_along_curve(
    documents: DataFrame,
    columns: Sequence[str],
    *,
    size: Column,
    id_column: str = "doc_id",
    shards: int = SHARDS,
    bits: int = BITS,
) -> DataFrame:
    """Every row with ``curve_index``, ``shard`` (0 to shards - 1) and ``slot`` (gapless in its shard).

    Shards are runs of the curve that differ in total ``size`` by about one row; ``size`` must be
    positive.  Null metadata counts as lowest.  Rows of one cell are ordered by a hash of their id, so
    a common value is cut like any other; repeated rows each get a slot.  An empty table gives an empty
    result; input columns named like an added one are replaced.
    """
    values = {f"v{i}": _sortable(documents, c) for i, c in enumerate(columns)}
    rows = pack(documents, **values, size=size.cast("long"), tie=F.xxhash64(F.col(f"`{id_column}`")))
    for v, c in zip(values, columns):
        if isinstance(documents.schema[c].dataType, StringType):
            places = _text_places(documents, c)
            rows = rows.join(places, F.col(v) == F.col("text"), "left").withColumn(v, F.col("place")).drop("text", "place")
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    found = rows.agg(*[F.percentile_approx(v, steps, 1000).alias(v) for v in values], F.sum("size").alias("size"))
    whole = found.first()

    def level(v: str) -> Column:
        inside = [F.when(F.col(v) > edge, 1).otherwise(0) for edge in sorted(set(whole[v] or []))]
        return sum(inside, F.lit(0))

    grid = documents.sparkSession.createDataFrame(
        [(*cell, curve_position(cell, bits)) for cell in product(range(1 << bits), repeat=len(columns))],
        ", ".join([*[f"{v}_level int" for v in values], "curve_index long"]),
    )
    levels = rows.select("*", *[level(v).cast("int").alias(f"{v}_level") for v in values])
    # the grid has 2**(bits * columns) rows, whatever the input
    placed = levels.join(F.broadcast(grid), [f"{v}_level" for v in values]).select(
        "row", "curve_index", "tie", "size", F.lit(1).cast("long").alias("one")
    )
    ordered = with_running_totals(placed, ["size", "one"], ["curve_index", "tie", "size"])
    shard = F.least(F.floor(F.col("size_before") * shards / F.lit(whole["size"] or 1)), F.lit(shards - 1)).cast("int")
    cut = ordered.withColumn("shard", shard)
    starts = cut.groupBy("shard").agg(F.min("one_before").alias("start"))
    # starts has one row for each shard
    slots = cut.join(F.broadcast(starts), "shard")
    return unpack(
        slots, curve_index=F.col("curve_index"), shard=F.col("shard"), slot=F.col("one_before") - F.col("start")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new folder with a sub-folder for each shard, whose files follow the curve."""
    (
        sharded.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard all ``documents`` by language, source and length into equal bytes of text."""
    text = F.coalesce("text", F.lit(""))
    narrow = load(spark, tables_dir, "documents").select(
        "doc_id", "lang", "source", "n_chars",
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shard_along_curve(narrow, ["lang", "source", "n_chars"], size=F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve_index",
    )
