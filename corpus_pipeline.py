"""From raw documents to packed token sequences: filter, clean, deduplicate, mix and pack.

Each stage takes (spark, docs, tables_dir) and returns a table with the columns of ``documents``, the last
one the packed pieces.  Stages are written before the next one reads them, so a failed run loses one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.boilerplate_lines import remove_shared_lines
from ordertide.llm.ngram_join import one_of_each_class
from ordertide.llm.pattern_packing import pack_documents
from ordertide.llm.quality_rules import apply_quality_rules, train_quality_model
from ordertide.llm.source_mix import label_weights, mix_sources, word_count
from ordertide.llm.tables import written
from ordertide.llm.token_ids import tokenizer_path
from ordertide.session import load


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, by a model of the labelled ones."""
    model = train_quality_model(docs, load(spark, tables_dir, "labels"))
    return apply_quality_rules(docs, model).where("kept").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that many sources share; those that had no other line go."""
    left = remove_shared_lines(docs).where((F.col("removed_lines") == 0) | (F.btrim("text", F.lit(" \t\r\n")) != ""))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return one_of_each_class(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: a document read twice is two rows."""
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("words")), "sizes")
    weighted = label_weights(sized, load(spark, tables_dir, "labels"))
    mixed = mix_sources(weighted, size=F.col("words"), quality_weight=F.col("quality_weight")).where("copies > 0")
    # how often a document is taken follows from its id and source; the texts are moved only once, by id
    taken = mixed.groupBy(F.col("doc_id").alias("id"), F.col("source").alias("from")).agg(F.max("copies").alias("copies"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("from"))
    times = docs.select(F.struct("*").alias("row"), "doc_id", "source").join(taken, same)
    return times.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, cut and packed into sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources to target weights", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = load(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), "stage")
    return STAGES[-1][1](spark, docs, tables_dir)
