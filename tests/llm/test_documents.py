"""Line removal, fingerprints, sharding, mixing and URL lists on small rows (all made up)."""

import datetime as dt
from itertools import product

import pytest
from pyspark.sql import functions as F

from ordertide.llm.boilerplate_lines import remove_shared_lines
from ordertide.llm.curve_shards import curve_position, shard_along_curve, write_shards
from ordertide.llm.source_mix import document_mix, label_weights, mix_sources, word_count
from ordertide.llm.syncmers import fingerprint, likeness, with_next
from ordertide.llm.url_lists import judge_captures

DOCS = "doc_id long, text string, source string, shard string, row string"
ODD = [(1, None, None, "a", "b"), (1, None, None, "a", "b"), (None, "", "s", None, None), (2, "word", "s", "x", "y"), (3, "w " * 5000, "t", "x", "y")]


def test_lines_of_many_sites_stay_once(spark):
    rows = [(i, f"own {i}\n Shared note \nmore {i}", f"s{i}", "x", "y") for i in range(12)]
    rows += [(20 + i, f"few\nonly {i}", f"s{i}", "x", "y") for i in range(9)]
    rows += [(40 + i, "whole copy\nof two lines", f"s{i}", "x", "y") for i in range(15)]
    found = {r.doc_id: r for r in remove_shared_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert sorted(found[i].removed_lines for i in range(12)) == [0] + [1] * 11
    assert all(found[i].text == f"own {i}\nmore {i}" for i in range(12) if found[i].removed_lines)
    assert all(found[r[0]].text == r[1] for r in rows[12:])


def test_shared_lines_are_found_in_mirrored_texts(spark):
    rows = [(i, f"own {i}\nfooter", f"s{site}", "x", "y") for i in range(12) for site in range(12)]
    found = remove_shared_lines(spark.createDataFrame(rows, DOCS)).groupBy("doc_id").agg(F.sum("removed_lines").alias("n"))
    assert sorted(r.n for r in found.collect()) == [0] + [12] * 11


def test_fingerprints_find_shared_text_and_nothing_else(spark):
    words = [f"w{i * 7919 % 1009}" for i in range(600)]
    texts = {"own": words[:300], "half": words[:150] + words[400:550], "moved": ["new", "start"] + words[:300], "other": words[300:]}
    df = spark.createDataFrame([tuple(" ".join(t) for t in texts.values())], ", ".join(f"{k} string" for k in texts))
    prints = df.select(*[fingerprint(F.col(c)).alias(c) for c in texts])
    r = prints.select(*[likeness(F.col("own"), F.col(c)).alias(c) for c in texts]).first()
    assert r.own == 1 and 0.1 < r.half < 0.6 and r.moved > 0.8 and r.other == 0
    odd = spark.createDataFrame(ODD, DOCS).select(fingerprint(F.col("text")).alias("p"), "text").collect()
    assert [bool(x.p) for x in odd] == [bool(x.text) for x in odd]


def test_long_texts_show_short_shared_passages(spark):
    word = lambda kind, n: [f"{kind}{i}" for i in range(n)]
    long, passage = word("a", 20_000), word("p", 60)
    texts = {
        "own": long[:9000] + passage + long[9000:], "other": word("b", 5000) + passage + word("c", 5000),
        "changed": long[:9000] + word("q", 60) + long[9000:],
        "mixed": [w for i in range(0, 16_000, 8) for w in [*long[16_000 - i : 16_004 - i], f"x{i}"]],
    }
    df = spark.createDataFrame([tuple(" ".join(t) for t in texts.values())], ", ".join(f"{k} string" for k in texts))
    prints = df.select(*[fingerprint(F.col(c)).alias(c) for c in texts])
    r = prints.select(*[likeness(F.col("own"), F.col(c)).alias(c) for c in texts]).first()
    assert r.own == 1 and 0 < r.other < 0.01 and 0.98 < r.changed < 1 and r.mixed < 0.01


def test_next_rows_follow_descending_ids(spark):
    ids = [5, 900, 17, 3, 44, 250, 81]
    df = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    order = sorted(ids, reverse=True)
    want = dict(zip(order, [f"t{i}" for i in order[1:] + order[:1]]))
    assert {r.doc_id: r.next_text for r in with_next(df, ["text"]).collect()} == want
    assert with_next(df.limit(0), ["text"]).count() == 0


@pytest.mark.parametrize("axes,bits", [(2, 3), (3, 2)])
def test_curve_visits_neighbours(axes, bits):
    cells = sorted(product(range(1 << bits), repeat=axes), key=lambda c: curve_position(c, bits))
    assert [curve_position(c, bits) for c in cells] == list(range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(cells, cells[1:]))


def test_shards_are_even_gapless_and_narrow(spark, scratch_dir):
    df = spark.range(4000).selectExpr("id as doc_id", "id * 37 % 100 as a", "concat('s', id % 10) as b", "id % 3 + 1 as size")
    sharded = shard_along_curve(df, ["a", "b"], size=F.col("size")).cache()
    per = sharded.groupBy("shard").agg(
        F.sum("size").alias("size"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last"), F.min("slot").alias("first"),
        F.count("*").alias("n"), (F.max("a") - F.min("a")).alias("span"),
    ).collect()
    assert len(per) == 8 and max(r.size for r in per) - min(r.size for r in per) <= 6
    assert all(r.slots == r.n == r.last + 1 and r.first == 0 for r in per)
    assert sum(r.span for r in per) < 0.75 * 8 * 99
    write_shards(sharded, f"{scratch_dir}/shards")
    assert spark.read.parquet(f"{scratch_dir}/shards").count() == 4000
    odd = shard_along_curve(spark.createDataFrame(ODD, DOCS), ["source", "doc_id"], size=F.lit(1)).collect()
    assert sorted(str(r.row) for r in odd) == ["None", "b", "b", "y", "y"]
    assert shard_along_curve(df.limit(0), ["a", "b"], size=F.col("size")).count() == 0


def test_texts_that_begin_alike_are_told_apart(spark):
    df = spark.range(4000).selectExpr("id as doc_id", "concat('https://www.site', lpad(id % 64, 2, '0')) as a", "id as text")
    narrow = shard_along_curve(df, ["a"], size=F.lit(1)).groupBy("shard").agg(F.count_distinct("a").alias("n")).collect()
    # 64 sites in 16 ranges of four; an eighth of the rows touches three ranges at most
    assert len(narrow) == 8 and all(r.n <= 12 for r in narrow)


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 9), f"s{i % 4}" if i % 40 else None, "x", "y") for i in range(4000)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mix_sources(docs, size=word_count(F.col("text")), quality_weight=F.when(F.col("doc_id") % 8 < 4, 4.0).otherwise(1.0)).cache()
    per = mixed.groupBy("source").agg(F.max("target").alias("t"), F.sum(F.col("size") * F.col("copies")).alias("n"), F.max("source_size").alias("s"), F.sum("size").alias("sum")).collect()
    assert all(abs(r.t - r.n) <= 9 and r.t <= 3 * r.s and r.s == r.sum for r in per)
    assert abs(sum(r.t for r in per) - sum(r.s for r in per)) < 1e-6 * sum(r.s for r in per)
    light = mixed.where("source = 's2'").groupBy((F.col("doc_id") % 8 < 4).alias("good")).agg(F.avg("copies").alias("c")).collect()
    assert {r.good: r.c for r in light}[True] > {r.good: r.c for r in light}.get(False, 0)
    assert mix_sources(spark.createDataFrame(ODD, DOCS), size=word_count(F.col("text")), quality_weight=F.lit(None)).count() == 5
    assert mix_sources(docs.limit(0), size=F.lit(1), quality_weight=F.lit(1.0)).count() == 0


def test_mix_of_documents_reads_their_texts_once(spark, scratch_dir):
    rows = ODD + [(10 + i, "w " * (i % 7), f"s{i % 3}", "x", "y") for i in range(60)]
    marks = [(1, 1, 0), (2, 0, 0), (2, 1, 1), (12, 1, 0), (12, 1, 0), (13, None, None), (None, 1, 0), (99, 1, 0)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    mixed = document_mix(spark, scratch_dir)
    assert not [f for f in mixed.inputFiles() if "/documents.parquet/" in f]

    docs, labels = (spark.read.parquet(f"{scratch_dir}/{t}.parquet") for t in ("documents", "labels"))
    weighted = label_weights(docs, labels)
    want = mix_sources(weighted, size=word_count(F.col("text")), quality_weight=F.col("quality_weight"))
    columns = ["doc_id", "size", "source_size", "target", "copies"]
    found = [sorted(map(str, df.select(*columns).collect())) for df in (mixed, want)]
    assert len(found[0]) == len(rows) and found[0] == found[1]


def test_captures_are_judged_by_the_entries_of_their_time(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    changes = spark.createDataFrame(
        [("example.com", day(5), "block"), ("example.com", day(20), None), ("a.example.com/Ok/", day(8), "allow"), (None, day(1), "block")],
        "entry string, since timestamp, verdict string",
    )
    cases = [
        ("http://a.example.com/x", 4, False), ("http://a.example.com/x", 5, True), ("http://u@A.EXAMPLE.com:80/x?q", 19, True),
        ("http://a.example.com/x", 20, False), ("https://a.example.com/ok/page#top", 7, True), ("https://a.example.com/ok/page", 8, False),
        ("https://a.example.com/okay", 9, True), ("http://notexample.com/", 9, False), (None, 9, False), ("", 9, False), ("http://a.example.com/x", 5, True),
    ]
    df = spark.createDataFrame([(u, day(d), b, "kept") for u, d, b in cases], "url string, fetched_at timestamp, want boolean, at string")
    judged = judge_captures(df, changes).collect()
    assert len(judged) == len(cases) and all(r.blocked == r.want and r.at == "kept" for r in judged)
    assert judge_captures(df, changes.limit(0)).where("blocked").count() == 0
    top = spark.createDataFrame([("com", day(1), "block"), ("localhost", day(1), "block")], changes.schema)
    assert [r.url for r in judge_captures(df.limit(1).withColumn("url", F.explode(F.array(F.lit("http://a.com/"), F.lit("http://localhost/")))), top).where("blocked").collect()] == ["http://localhost/"]
