"""Removal of lines that many sites share, such as licence notes, menus and footers.

A line's spread is the number of distinct sites that print it, or of distinct texts that have it if those
are fewer.  HyperLogLog sketches give the spread of every line in one aggregation; only lines whose
estimate is near the limit are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.tables import pack, unpack, written
from ordertide.session import load

#: Distinct sites, and distinct texts, from which on a line is boilerplate.
MIN_SITES = 10
#: Sketches have 2**SKETCH_BITS registers: a standard error of 1.04 / sqrt(registers).
SKETCH_BITS = 9
#: Estimates within so many standard errors of the limit are counted exactly.
DOUBT = 4


def remove_shared_lines(
    documents: DataFrame,
    *,
    site_column: str = "source",
    text_column: str = "text",
    min_sites: int = MIN_SITES,
) -> DataFrame:
    """Every row with boilerplate lines taken out of its text, and their number in ``removed_lines``.

    Of all texts with such a line, the one with the lowest hash keeps it, so no content is lost whole.
    A line must stand in ``min_sites`` different texts, too: copies of a few whole texts on many sites are
    repeated documents, not repeated lines.
    Lines are compared without outer blanks; blank lines stay; a null site counts as a site of its own.
    A null text stays null; a text of boilerplate only becomes empty.  Repeated rows are treated alike.
    """
    text = F.col(f"`{text_column}`")
    key = F.xxhash64(F.coalesce(text, F.lit("")))
    site = F.xxhash64(F.coalesce(F.col(f"`{site_column}`").cast("string"), F.lit("\0")))
    lines = written(
        documents.select(key.alias("text_key"), site.alias("site"), F.posexplode(F.split(text, "\n")))
        .withColumn("line", F.btrim("col", F.lit(" \t\r")))
        .where("line != ''")
        .select("text_key", "site", F.col("pos").alias("position"), F.xxhash64("line").alias("line")),
        "lines",
    )
    error = DOUBT * 1.04 / 2 ** (SKETCH_BITS / 2)
    estimate = lambda column: F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS))
    spread = written(
        lines.groupBy("line")
        .agg(F.least(estimate("site"), estimate("text_key")).alias("spread"), F.min("text_key").alias("keeper"))
        .where(F.col("spread") >= min_sites * (1 - error)),
        "line-spread",
    )
    sure = F.col("spread") > min_sites * (1 + error)
    exact = (
        lines.join(spread.where(~sure).select("line", "keeper"), "line")
        .groupBy("line", "keeper")
        .agg(F.least(F.count_distinct("site"), F.count_distinct("text_key")).alias("spread"))
        .where(F.col("spread") >= min_sites)
    )
    shared = spread.where(sure).unionByName(exact).select("line", "keeper")
    gone = (
        lines.join(shared, "line")
        .where("text_key != keeper")
        .groupBy("text_key")
        .agg(F.collect_set("position").alias("gone"))
    )
    rows = pack(documents, text_key=key, text=text).join(gone, "text_key", "left")
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("gone", i))
    return unpack(
        rows,
        **{text_column: F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))},
        removed_lines=F.coalesce(F.size("gone"), F.lit(0)),
    ).select(*documents.columns, "removed_lines")


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents``, without the lines that ten or more sources share."""
    return remove_shared_lines(load(spark, tables_dir, "documents").select("doc_id", "source", "text"))
