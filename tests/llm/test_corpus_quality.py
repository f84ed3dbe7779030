"""Text measures against plain Python, and both classifiers on held-out texts (all texts are made up)."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordertide.llm import hashed_text
from ordertide.llm.quality_grades import grade_documents, rating, train_grades
from ordertide.llm.quality_rules import apply_quality_rules, text_measures, train_quality_model

ODD_TEXTS = [None, "", "  \n\t", "one", "a b c d e a b c d e", "é ü x # $%\nline\nline\n \n line", "x " * 3000, "a\rb\x0bc\x0cd", "日本 語"]
COLUMNS = "doc_id long, text string, kept string, source string"


def measures_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(runs)
    covered = {i + j for i, r in enumerate(runs) if count[r] > 1 for j in range(5)}
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)]


def test_measures_match_plain_python():
    r = random.Random(1)
    texts = ODD_TEXTS + ["".join(r.choice(["a ", "b ", "c\n", "é", "#"]) for _ in range(r.randrange(80))) for _ in range(200)]
    got = list(zip(*[x.tolist() for x in text_measures(pa.array(texts, pa.string()))]))
    assert [list(x) for x in got] == [measures_of(t) for t in texts]


def test_a_text_has_the_same_score_alone_and_among_others():
    weights = np.random.default_rng(4).normal(size=1 << hashed_text.BITS)
    texts = [None, "", "a", "a a", "a b", "b", "b é", "日本", "ab", "abc", "x y", "y", " y", "word " * 50, "word"]
    together = hashed_text.scores(pa.array(texts * 2), weights)
    alone = [hashed_text.scores(pa.array([t], pa.string()), weights)[0] for t in texts] * 2
    assert np.allclose(together, alone, atol=1e-9)


def corpus(spark, n=240):
    """Good texts, toxic ones with an insult, and shouting."""
    r, rows = random.Random(2), []
    for i in range(n):
        words = [r.choice("sun moon river stone tree cloud bird leaf wind rain".split()) + r.choice("abcdefgh") for _ in range(60)]
        kind = i % 3
        if kind == 1:
            for _ in range(3):
                words[r.randrange(60)] = "blockhead"
        text = " ".join(w.upper() + "!!" if kind == 0 else w for w in words)
        rows.append((i, text, "input", "s", int(kind > 0), int(kind == 1)))
    return spark.createDataFrame(rows, COLUMNS + ", quality int, toxic int")


def test_rules_keep_good_held_out_texts(spark):
    known = corpus(spark)
    docs, labels = known.select("doc_id", "text", "kept", "source"), known.where("doc_id < 150").select("doc_id", "quality", "toxic")
    judged = apply_quality_rules(docs, train_quality_model(docs, labels)).join(known.select("doc_id", "quality"), "doc_id")
    assert judged.columns[:3] == ["doc_id", "text", "source"]
    assert judged.where("doc_id >= 150 and kept != (quality = 1)").count() <= 2


def test_grades_order_held_out_texts(spark):
    known = corpus(spark)
    ratings = known.where("doc_id < 180").select("doc_id", rating().alias("grade"))
    graded = grade_documents(known, train_grades(known, ratings)).where("doc_id >= 180")
    means = [r.m for r in graded.groupBy(rating().alias("g")).agg(F.avg("expected_grade").alias("m")).orderBy("g").collect()]
    assert means == sorted(means) and means[2] - means[0] > 1
    assert graded.where(rating() == 2).where("kept").count() >= 18 and graded.where(rating() == 0).where("kept").count() == 0


@pytest.mark.parametrize("rows", [[], [(i if i else None, t, "x", None) for i, t in enumerate(ODD_TEXTS * 2)]])
def test_odd_and_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    judged = apply_quality_rules(docs, train_quality_model(docs, labels)).collect()
    assert len(judged) == len(rows) and all(r.base_failed or r.probability == 0.5 for r in judged)
    graded = grade_documents(docs, train_grades(docs, labels.select("doc_id", rating().alias("grade"))))
    assert graded.count() == len(rows)
