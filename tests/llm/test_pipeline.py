"""The corpus pipeline from documents to packed sequences (small rows made up)."""

from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from ordertide.session import load


def test_stages_keep_their_promises(spark, tables_dir):
    docs = load(spark, tables_dir, "documents")
    columns = docs.columns
    for (name, stage), fewer in zip(corpus_pipeline.STAGES[:-1], (True, True, True, False)):
        kept = stage(spark, docs, tables_dir).cache()
        assert kept.columns == columns and kept.count() > 0, name
        assert kept.join(docs, "doc_id", "left_anti").count() == 0, name
        assert not fewer or kept.count() == kept.select("doc_id").distinct().count() <= docs.count(), name
        docs = kept
    packed = corpus_pipeline.pack(spark, docs, tables_dir)
    found = Counter(r.doc_id for r in packed.where("piece = 0").select("doc_id").collect())
    assert found == Counter(r.doc_id for r in docs.select("doc_id").collect())
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0


def test_mix_repeats_whole_rows(spark, tables_dir):
    """A document is read as often as the mix takes it; repeated rows and odd values keep their columns."""
    schema = load(spark, tables_dir, "documents").schema
    rows = [(i, f"text {i} " * 20, "en", "small" if i % 5 else None, 100) for i in range(40)] + [(3, "text 3 " * 20, "en", "small", 100)] * 2
    rows += [(100 + i, "word " * 400, None, "large", 2000) for i in range(40)] + [(200, None, None, "large", None)]
    docs = spark.createDataFrame(rows, schema)
    taken = Counter(map(tuple, corpus_pipeline.mix(spark, docs, tables_dir).collect()))
    assert set(taken) <= set(rows) and max(n / rows.count(r) for r, n in taken.items()) <= 3
    assert taken[rows[3]] % 3 == 0
