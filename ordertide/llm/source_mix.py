"""Mixing sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis).

Each source gets a word budget from its weight.  Whole passes over a source come first; the rest of the
budget goes to the documents with the smallest exponential keys, where a document of twice the quality
weight has a key half as large on average.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.tables import pack, unpack, with_running_totals, written
from ordertide.session import load

#: Weights of the sources in order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: A source is read at most so many times.
MAX_PASSES = 3


def word_count(text: Column) -> Column:
    """Words of a text, cut at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def label_weights(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with ``quality_weight``: 2 if labelled good, 0.5 good but toxic, 0.25 poor, else 1.

    Of several labels of one document the best counts.
    """
    weight = F.when(F.col("quality") == 0, 0.25).when(F.col("toxic") == 1, 0.5).when(F.col("quality") == 1, 2.0)
    best = labels.groupBy(F.col("doc_id").alias("labelled")).agg(F.max(weight).alias("best"))
    joined = pack(documents, id=F.col("doc_id")).join(best, F.col("id") == F.col("labelled"), "left")
    return unpack(joined, quality_weight=F.coalesce("best", F.lit(1.0)))


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Word budget ``target`` of each source, from one row (group, source, source_size) a source.

    Budgets share the total size by weight.  What a source can't use within ``max_passes`` goes to the
    others by weight: with sources sorted by limit / weight, all up to some point are at their limits and
    the rest share what is left.
    """
    # one row a source, so the unpartitioned windows stay small
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    listed = sizes.withColumn("place", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    )
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    filled = (
        listed.withColumn("limit", (max_passes * F.col("source_size")).cast("double"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("limits_before", F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
        .withColumn("full", F.col("limits_before") + F.col("limit") / F.col("weight") * F.col("weight_left") <= F.col("total"))
    )
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    sharing = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    share = F.when(sharing > 0, left / F.nullif(sharing, F.lit(0.0)) * F.col("weight"))
    return filled.select(
        "group", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(F.least(share, F.col("limit"))).alias("target")
    )


def mix_sources(
    documents: DataFrame,
    *,
    size: Column,
    quality_weight: Column,
    id_column: str = "doc_id",
    source_column: str = "source",
    weights: Sequence[float] = SOURCE_WEIGHTS,
    max_passes: int = MAX_PASSES,
    seed: int = 0,
) -> DataFrame:
    """Every row with ``size``, its source's ``source_size`` and ``target``, and ``copies`` that the mix takes.

    Taken documents of a source are those up to one point in the order of their keys, so only that point
    of each source is joined back to the documents.  Keys follow from id and seed: reruns agree, and
    repeated rows share their fate.  Null sources form one source, last in order; weights that are null
    or not positive count as the least (1e-6).  Input columns named like an added one are replaced.
    """
    id_, source = F.col(f"`{id_column}`"), F.col(f"`{source_column}`").cast("string")
    even = (F.xxhash64(id_, F.lit(seed)).bitwiseAND((1 << 53) - 1) + 0.5) / float(1 << 53)
    key = -F.log(even) / F.greatest(F.coalesce(quality_weight, F.lit(0.0)), F.lit(1e-6))
    rows = pack(
        documents, group=F.coalesce(F.concat(F.lit("="), source), F.lit("")), source=source, size=size,
        key=F.struct(key.alias("key"), F.xxhash64(id_, F.lit(seed + 1)).alias("tie")),
    )
    narrow = rows.select("group", "source", "size", "key")
    targets = source_targets(narrow.groupBy("group", "source").agg(F.sum("size").alias("source_size")), weights, max_passes)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    goals = targets.withColumn("passes", passes).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    ordered = with_running_totals(narrow.select("group", "key", "size"), ["size"], ["key", "size"], "group")
    ends = (
        ordered.join(goals.select("group", "rest"), "group")
        .where((F.col("rest") > 0) & (F.col("size_before") + F.col("size") / 2 <= F.col("rest")))
        .groupBy("group")
        .agg(F.max_by("key", "key").alias("end"))
    )
    mixed = rows.join(goals.join(ends, "group", "left"), "group")
    copies = F.col("passes") + F.coalesce((F.col("key") <= F.col("end")).cast("int"), F.lit(0))
    return unpack(
        mixed, size=F.col("size"), source_size=F.col("source_size"), target=F.col("target"), copies=copies.cast("int")
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all ``documents`` takes from each, with weights from ``labels``.

    The mix reads its rows several times, so the word counts and weights are stored first.
    """
    sized = load(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    weighted = written(label_weights(sized, load(spark, tables_dir, "labels")), "sizes")
    return mix_sources(weighted, size=F.col("words"), quality_weight=F.col("quality_weight")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
