"""Collocations against a plain count of every word sequence (all rows made up)."""

import random
import re
from collections import Counter, defaultdict

from ordertide.llm.collocations import collocations

DOCS = "doc_id long, text string, lang string, n string, phrase string"


def by_hand(rows, min_count, top):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            for size in range(5):
                for i in range(len(words) - size + (size > 0)):
                    counts["und" if lang is None else lang][tuple(words[i : i + size])] += 1
    found = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        left = []
        for p, a in phrases.items():
            if any(len(q) > len(p) and inside(p, q) and 100 * b >= 80 * a for q, b in phrases.items()):
                continue
            score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            left.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(left)[:top], 1)]
    return sorted(found)


def test_equals_a_plain_count(spark):
    random.seed(5)
    words = ["New", "york", "new", "of", "the", "Ünter", "ünter", "x", "　", "1", "a-b"]
    gaps = [" ", " ", " ", "\t", "  ", ". ", "\n", ",", " ;"]
    text = lambda n: "".join(random.choice(words[: random.randint(2, 11)]) + random.choice(gaps) for _ in range(n))
    rows = [(i, text(random.randint(0, 60)), random.choice(["en", "de", None, "und"]), "x", "y") for i in range(300)]
    rows += [(1, None, "en", None, None), (1, "", None, None, None), (2, "in spite of it " * 3000, "en", "x", "y")]
    rows += [(3, "same row here", "fr", "x", "y")] * 40
    df = spark.createDataFrame(rows, DOCS).repartition(3)
    for min_count, top in ((5, 1000), (30, 7)):
        found = sorted(map(tuple, collocations(df, min_count=min_count, top=top).collect()))
        assert found == by_hand(rows, min_count, top) and found


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0
    assert collocations(spark.createDataFrame([(1, None, None, None, None)], DOCS)).count() == 0
