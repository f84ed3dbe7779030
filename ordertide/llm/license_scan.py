"""Licence notices in texts, found by diagonal voting.

Each run of words of a text is joined to the places where a template has the same run.  All runs of one
quoted notice have about the same distance between their places in text and template, its diagonal, so hits
are counted by diagonal.  An added or missing word shifts the diagonal a little: neighbouring ones are merged.
A merged span counts if it covers enough of its template.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from pyspark.sql.window import Window

from ordertide.llm.tables import bound_batches
from ordertide.llm.text_batches import Texts, slices, windows
from ordertide.session import load

#: Short names of licences, by label: every place counts where the words stand one after the other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
MORE_PHRASES = {
    "bsd license": "bsd",
    "cc by 4 0": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
}
#: Opening words of licence texts and file headers, by label; they may differ in a fifth of their words.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gpl",
    "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
    "use, compile, sell, or distribute this software": "unlicense",
}
TEMPLATES = PHRASES | MORE_PHRASES | NOTICES

#: Templates shorter than the second size are found by runs of two words, the others by runs of five.
SIZES = (2, 5)
#: Diagonals of a long template that differ by at most so many words belong to one span.
MAX_SHIFT = 5
#: Share of the words of template and span that must agree.
MIN_SCORE = 0.8
#: The template table is sent to all tasks, so its size is bounded.
MAX_TEMPLATE_WORDS = 100_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: Word bytes: digits, letters and all of non-ASCII characters.
_IN_WORD = np.array([chr(b).isalnum() or b >= 0x80 for b in range(128)] + [True] * 128)


def _runs(text: Texts) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Number of words before each text, and for each size the place and hash of every run of words."""
    text.data = _LOWER[text.data]
    starts, ends, first = text.spans(_IN_WORD[text.data])
    words = text.hashes(starts, ends)
    end = np.repeat(first[1:], np.diff(first))
    found = []
    for size in SIZES:
        at, hashes = windows(words, first, size)
        whole = at + size <= end[at]
        found.append((at[whole], (hashes[whole] | np.uint64(1)).view(np.int64)))
    return first, found


def _gram_lists(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, pa.Array]]:
    """For slices of a batch: bounds, words per text, and each text's list of a zero and all its run hashes by size."""
    for a, b, text in slices(column):
        first, found = _runs(text)
        owners = [np.searchsorted(first, at, "right") - 1 for at, _ in found]
        sizes = np.array([np.bincount(owner, minlength=len(text)) for owner in owners])
        offsets = np.concatenate([[0], np.cumsum(1 + sizes.sum(axis=0))])
        grams = np.zeros(offsets[-1], np.int64)
        start = offsets[:-1] + 1
        for (_, hashes), owner, size in zip(found, owners, sizes):
            grams[np.arange(len(hashes)) + (start - (np.cumsum(size) - size))[owner]] = hashes
            start = start + size
        yield a, b, np.diff(first), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(grams))


def _template_runs(spark: SparkSession, templates: Mapping[str, str]) -> DataFrame:
    """(gram, template, license, template_words, size, position) of every run; the zero gram leads to no template."""
    rows: list[tuple] = [(0, None, None, None, None, None)]
    words = 0
    for template, label in templates.items():
        first, found = _runs(Texts(pa.array([template])))
        n = int(first[-1])
        if n < SIZES[0]:
            raise ValueError(f"a licence template needs {SIZES[0]} words or more: {template!r}")
        words += n
        which = int(n >= SIZES[1])
        rows += [(int(gram), template, label, n, SIZES[which], int(at)) for at, gram in zip(*found[which])]
    if words > MAX_TEMPLATE_WORDS:
        raise ValueError(f"licence templates hold {words} words; at most {MAX_TEMPLATE_WORDS} are allowed")
    schema = "gram long, template string, license string, template_words int, size int, position int"
    return spark.createDataFrame(rows, schema)


def scan_licenses(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    templates: Mapping[str, str] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """(id, n_words, spans) for every row: where its text quotes which licence.

    ``templates`` maps licence texts to labels.  A span has template, license, first_word and last_word (counted
    from 0) and score, the share of words that agree.  Templates under five words must match exactly.  Letter case
    and punctuation don't matter.  A null or empty text has no words and no spans; repeated rows each give a row,
    and so do rows that share an id but not the text.
    """
    id_type = documents.schema[id_column].dataType
    schema = StructType([StructField("id", id_type), StructField("text_key", LongType())])
    schema = schema.add("n_words", LongType()).add("grams", ArrayType(LongType()))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, n_words, lists in _gram_lists(batch["text"]):
                own = [batch[c].slice(a, b - a) for c in ("id", "text_key")]
                yield pa.RecordBatch.from_arrays([*own, pa.array(n_words.astype(np.int64)), lists], schema.names)

    text = F.col(f"`{text_column}`")
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    runs = bound_batches(rows).mapInArrow(grams, schema).select("id", "text_key", "n_words", F.posexplode("grams").alias("place", "gram"))
    hits = runs.join(F.broadcast(_template_runs(documents.sparkSession, templates)), "gram")

    # a text's own list has its runs of two words first, after the zero
    pairs = F.greatest(F.col("n_words") - SIZES[0] + 1, F.lit(0))
    word = F.col("place") - 1 - F.when(F.col("size") == SIZES[1], pairs).otherwise(0)
    text_of = ["id", "text_key", "n_words"]
    notice = ["template", "license", "template_words", "size"]
    votes = (
        hits.withColumn("diagonal", word - F.col("position")).repartition("id", "text_key")
        .groupBy(*text_of, *notice, "diagonal").agg(F.collect_set("position").alias("positions"), F.count("*").alias("votes"))
    )
    along = Window.partitionBy(*text_of, *notice).orderBy("diagonal")
    shift = F.when(F.col("size") == SIZES[1], MAX_SHIFT).otherwise(0)
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > shift, F.lit(True))
    spans = votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(along)).groupBy(*text_of, *notice, "span").agg(
        F.min(F.col("diagonal") + F.array_min("positions")).alias("first_word"),
        (F.max(F.col("diagonal") + F.array_max("positions")) + F.col("size") - 1).alias("last_word"),
        F.array_distinct(F.flatten(F.collect_list("positions"))).alias("positions"),
        F.max("votes").alias("votes"),
    )
    agreeing = F.size(F.array_distinct(F.flatten(F.transform("positions", lambda p: F.sequence(p, p + F.col("size") - 1)))))
    score = agreeing / F.greatest(F.col("template_words"), F.col("last_word") - F.col("first_word") + 1)
    span = F.struct("template", "license", "first_word", "last_word", "score")
    found = spans.withColumn("score", score).groupBy(*text_of).agg(
        F.array_sort(F.collect_list(F.when(F.col("score") >= min_score, span))).alias("spans"),
        F.max(F.when(F.col("template").isNull(), F.col("votes"))).alias("rows"),
    )
    return found.select("id", "n_words", "spans", F.explode(F.sequence(F.lit(1), "rows"))).select(F.col("id").alias(id_column), "n_words", "spans")


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each of ``documents`` names or quotes; ``base`` columns regard three short names only."""
    named = F.filter("spans", lambda s: s["template"].isin(*PHRASES))
    starts = F.transform("named", lambda s: s["first_word"].cast("long"))
    return scan_licenses(load(spark, tables_dir, "documents")).withColumn("named", named).select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _joined(F.col("named.license")).alias("base_labels"),
        _joined(F.col("spans.license")).alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
        "spans",
    )
