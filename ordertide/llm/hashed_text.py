"""Linear text models on hashed word and character n-grams, fitted on a bounded labelled sample.

A text's features are its words, word pairs and four-byte strings, each hashed to one of
``2**BITS`` weights.  Words and pairs count 1 / sqrt(words), so that one telling word still shows in a
long text; byte strings count their share of the text.  A word that follows itself is one feature for all words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.tables import bound_batches
from ordertide.llm.text_batches import Texts, per_text, slices, windows

BITS = 18
#: Different grades that a model can have.
MAX_GRADES = 100
_BYTE_SHARE = 8.0
_WORD_FADE = 0.5
#: All pairs of one word with itself share a feature.
_SAME_WORD_TWICE = np.uint64(0x5A5A5A5A5A5A5A5A)


def _buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and pairs, words before each text, buckets of byte strings, strings before each."""
    starts, ends, first = texts.words()
    words = texts.hashes(starts, ends)
    pairs = np.zeros(len(words), np.uint64)
    if len(words):
        at, hashes = windows(words, first, 2)
        pairs[at] = hashes
        pairs[pairs == 0] = words[pairs == 0]
        again = np.flatnonzero(words[1:] == words[:-1]) + 1
        pairs[np.setdiff1d(again, first) - 1] = _SAME_WORD_TWICE
    data = np.concatenate([texts.data, np.zeros(3, np.uint8)]).astype(np.uint32)
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    for size in (1, 2, 3):  # the last byte strings end with their text
        at = texts.offsets[1:] - size
        grams[at[at >= texts.offsets[:-1]]] &= np.uint32((1 << 8 * size) - 1)
    grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    shift = np.uint64(64 - BITS)
    both = np.stack([words >> shift, pairs >> shift], axis=1).ravel().astype(np.int64)
    return both, first, grams, texts.offsets


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text its distinct buckets and their values."""
    for _, _, texts in slices(column):
        words, first, grams, offsets = _buckets(texts)
        for i in range(len(texts)):
            own, strings = words[2 * first[i] : 2 * first[i + 1]], grams[offsets[i] : offsets[i + 1]]
            where = np.concatenate([own, strings.astype(np.int64)])
            worth = np.concatenate(
                [
                    np.full(len(own), max(len(own) / 2, 1) ** -_WORD_FADE),
                    np.full(len(strings), _BYTE_SHARE / max(len(strings), 1)),
                ]
            )
            bucket, place = np.unique(where, return_inverse=True)
            yield bucket.astype(np.int32), np.bincount(place, worth, len(bucket)).astype(np.float32)


def scores(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The weighted sum of each text's features."""
    out = [np.zeros(0)]
    for _, _, texts in slices(column):
        words, first, grams, offsets = _buckets(texts)
        n = np.diff(first)
        by_word = per_text(weights[words].astype(np.float64), 2 * first) / np.maximum(n, 1) ** _WORD_FADE
        by_gram = per_text(weights[grams].astype(np.float64), offsets) / np.maximum(np.diff(offsets), 1)
        out.append(by_word + _BYTE_SHARE * by_gram)
    return np.concatenate(out)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, grade: str, rows_per_grade: int, id_column: str, text_column: str
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Features of up to ``rows_per_grade`` labelled texts of each grade: (grade, buckets, values).

    The sample is fixed by hashes of the ids, so that reruns fit the same model.
    """
    chosen = labels.where(F.col(grade).isNotNull() & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(grade).cast("int").alias("grade")
    )
    grades = [r.grade for r in chosen.select("grade").distinct().limit(MAX_GRADES + 1).collect()]
    if len(grades) > MAX_GRADES:
        raise ValueError(f"{grade} has more than {MAX_GRADES} different values; grades are meant to be few")
    order = F.xxhash64("id")
    parts = [chosen.where(F.col("grade") == g).orderBy(order, "id").limit(rows_per_grade) for g in sorted(grades)]
    if not parts:
        return []
    sample = parts[0]
    for part in parts[1:]:
        sample = sample.unionByName(part)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(features(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    batch["grade"],
                    pa.array([b.tobytes() for b, _ in rows], pa.binary()),
                    pa.array([v.tobytes() for _, v in rows], pa.binary()),
                ],
                ["id", "grade", "buckets", "values"],
            )

    # the sample has at most rows_per_grade rows of a few bytes for each grade
    labelled = texts.join(F.broadcast(sample), "id").select("id", "grade", "text")
    kind = f"id {labelled.schema['id'].dataType.simpleString()}, grade int, buckets binary, values binary"
    found = bound_batches(labelled).mapInArrow(extract, kind).toArrow()
    order = pc.sort_indices(found, [("id", "ascending"), ("buckets", "ascending")]).to_pylist()
    # the arrays share the memory of the received table
    grade, buckets, values = (found[c] for c in ("grade", "buckets", "values"))
    return [
        (grade[i].as_py(), np.frombuffer(buckets[i].as_buffer(), np.int32), np.frombuffer(values[i].as_buffer(), np.float32))
        for i in order
    ]


@dataclass
class GradeModel:
    """Cumulative-link model: P(grade <= level k) = sigmoid(thresholds[k] - score); two levels are logistic."""

    levels: list[int]
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """P(grade > level k) for all levels but the last, one column each."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -40, 40)))


def fit_grades(
    sample: list[tuple[int, np.ndarray, np.ndarray]], passes: int = 12, rate: float = 0.3, decay: float = 1e-6
) -> GradeModel:
    """Fit shared weights and ordered thresholds by adaptive gradient steps over shuffled mini-batches.

    Grades weigh alike however many rows each has.  With fewer than two grades the weights stay 0.
    """
    levels = sorted({g for g, _, _ in sample})
    weights = np.zeros(1 << BITS)
    cuts = np.arange(len(levels) - 1, dtype=float) - (len(levels) - 2) / 2
    if len(levels) < 2:
        return GradeModel(levels or [0], cuts[:0], weights.astype(np.float32))
    grade = np.searchsorted(levels, [g for g, _, _ in sample])
    share = len(sample) / (len(levels) * np.bincount(grade, minlength=len(levels)))
    squares, cut_squares = np.full(1 << BITS, 1e-6), np.full(len(cuts), 1e-6)
    random = np.random.default_rng(7)
    for _ in range(passes):
        for rows in np.array_split(random.permutation(len(sample)), max(1, len(sample) // 64)):
            at = np.concatenate([sample[i][1] for i in rows])
            value = np.concatenate([sample[i][2] for i in rows])
            row = np.repeat(np.arange(len(rows)), [len(sample[i][1]) for i in rows])
            score = np.bincount(row, weights[at] * value, len(rows))
            y = grade[rows]
            edges = np.concatenate([[-np.inf], cuts, [np.inf]])
            low, high = (1 / (1 + np.exp(np.clip(score - edges[y + k], -40, 40))) for k in (0, 1))
            # d(-log P)/d(score) and towards each row's two edges, for P = high - low
            both = np.maximum(high - low, 1e-9)
            to_high, to_low = high * (1 - high) / both * share[y], low * (1 - low) / both * share[y]
            slope = np.bincount(at, (to_high - to_low)[row] * value, 1 << BITS) / len(rows)
            slope += decay * weights
            squares += slope**2
            weights -= rate * slope / np.sqrt(squares)
            pull = np.bincount(y, to_high, len(levels))[:-1] - np.bincount(y, to_low, len(levels))[1:]
            cut_slope = -pull / len(rows)
            cut_squares += cut_slope**2
            cuts = np.maximum.accumulate(cuts - rate * cut_slope / np.sqrt(cut_squares))
    return GradeModel(levels, cuts, weights.astype(np.float32))
