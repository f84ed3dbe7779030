"""Licence spans against a plain search, on small texts (all made up but for the licence wording)."""

import random
import re

from ordertide.llm.license_scan import NOTICES, PHRASES, scan_licenses

DOCS = "doc_id long, text string, n_words string, spans string"


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def places(text):
    words = words_of(text)
    return sorted(
        (phrase, i)
        for phrase in PHRASES
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    )


def test_short_names_are_found_wherever_they_stand(spark):
    random.seed(3)
    parts = ["MIT", "License", "license,", "apache", "General", "public", "ünter", "license-mit", "x", "1", "\n", "--"]
    texts = [" ".join(random.choices(parts, k=random.randint(0, 40))) for _ in range(300)]
    texts += [None, "", "...", "mit", "mit license", "MIT\tLicense " * 3000, "a " * 70_000 + "Apache License"]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, DOCS).repartition(3)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i].n_words == len(words_of(text))
        assert sorted((s.template, s.first_word) for s in found[i].spans if s.template in PHRASES) == places(text), text


def test_notices_are_found_with_small_changes(spark):
    notice, label = next((n, x) for n, x in NOTICES.items() if x == "mit")
    words = notice.split()
    changed = words[:10] + ["really"] + words[10:30] + words[31:]
    rest = [f"w{i}" for i in range(40)]
    texts = {
        "whole": rest + words + rest, "changed": rest + changed, "half": rest + words[: len(words) // 2] + rest,
        "shuffled": sorted(words), "twice": words + rest + changed,
    }
    rows = [(name, " ".join(t)) for name, t in texts.items()]
    found = {r.doc_id: [s for s in r.spans if s.license == label] for r in scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert {k: len(v) for k, v in found.items()} == {"whole": 1, "changed": 1, "half": 0, "shuffled": 0, "twice": 2}
    whole, = found["whole"]
    assert (whole.first_word, whole.last_word, whole.score) == (40, 39 + len(words_of(notice)), 1.0)
    assert 0.8 <= found["changed"][0].score < 1


def test_repeated_rows_and_ids_keep_their_rows(spark):
    rows = [(1, "mit license", None, None)] * 3 + [(1, "apache license", "a", "b"), (None, "mit license", None, None), (2, None, None, None)]
    found = scan_licenses(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, [(s.license, s.first_word) for s in r.spans]) for r in found) == [
        (0, [("mit", 0)]), (1, [("apache", 0)]), (1, [("mit", 0)]), (1, [("mit", 0)]), (1, [("mit", 0)]), (2, [])
    ]
    assert scan_licenses(spark.createDataFrame([], DOCS)).count() == 0
