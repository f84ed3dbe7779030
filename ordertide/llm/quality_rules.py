"""Quality rules: simple counts of a text plus a calibrated classifier of hashed n-grams.

A document goes if it has too few words, repeats itself too much, or if a logistic regression on
hashed word and character n-grams, trained on labelled documents, finds it unlikely to be good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordertide.llm import hashed_text
from ordertide.llm.tables import map_texts
from ordertide.llm.text_batches import mix, per_text, release_memory, slices, windows
from ordertide.session import load

MIN_WORDS = 10
#: Largest share of words, in percent, that lie in a repeated run of ``REPEAT_WORDS`` words.
MAX_REPEATED_PERCENT = 20
REPEAT_WORDS = 5
MIN_PROBABILITY = 0.5
#: Labelled documents of each class that the classifier is fitted on.
TRAINING_ROWS_PER_CLASS = 3000
SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def text_measures(column: pa.Array) -> list[np.ndarray]:
    """Per text: words, code points in words, symbols, repeated lines, words in repeated runs.

    Null texts and texts of white space have 0 of each.
    """
    out = [[np.zeros(0, np.int64)] for _ in range(5)]
    for _, _, texts in slices(column):
        data, offsets = texts.data, texts.offsets
        starts, ends, first = texts.words()
        letters = ~np.isin(data, (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)) & ((data & 0xC0) != 0x80)
        found = [np.diff(first), per_text(letters.astype(np.int64), offsets), per_text(_IS_SYMBOL[data].astype(np.int64), offsets)]

        line_start, line_end, line_first = texts.spans(data != 0x0A)
        has_word = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
        text_of_line = np.repeat(np.arange(len(texts)), np.diff(line_first))[has_word]
        lines = texts.hashes(line_start[has_word], line_end[has_word])
        _, once = np.unique(mix(lines ^ mix(text_of_line.astype(np.uint64))), return_index=True)
        found.append(np.bincount(text_of_line, minlength=len(texts)) - np.bincount(text_of_line[once], minlength=len(texts)))

        at, runs = windows(texts.hashes(starts, ends), first, REPEAT_WORDS)
        text_of_word = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
        runs = mix(runs ^ mix(text_of_word[at]))
        ordered = np.sort(runs)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        covered = np.zeros(len(starts) + REPEAT_WORDS, np.int64)
        if len(twice):
            again = at[twice[np.minimum(np.searchsorted(twice, runs), len(twice) - 1)] == runs]
            covered[again] += 1
            covered[again + REPEAT_WORDS] -= 1
        found.append(per_text((np.cumsum(covered)[: len(starts)] > 0).astype(np.int64), first))
        for parts, values in zip(out, found):
            parts.append(values.astype(np.int64))
    return [np.concatenate(parts) for parts in out]


@dataclass
class QualityModel:
    """A logistic regression on hashed n-grams; ``slope`` and ``shift`` turn its scores into probabilities."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, column: pa.Array) -> np.ndarray:
        score = hashed_text.scores(column, self.weights)
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -40, 40)))


def calibrate(score: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits labels to held-out scores (Newton's method).

    Both classes weigh alike, and each label is softened by one observation, so the fit stays finite
    even if the scores separate the classes.
    """
    n = np.bincount(good.astype(int), minlength=2)
    if n.min() == 0:
        return 1.0, 0.0
    target = np.where(good, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
    weight = np.where(good, 0.5 / n[1], 0.5 / n[0])
    x, beta = np.stack([score, np.ones_like(score)], axis=1), np.zeros(2)
    loss = lambda b: (weight * (np.logaddexp(0, x @ b) - target * (x @ b))).sum() + 1e-6 * (b @ b)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -40, 40)))
        slope = x.T @ (weight * (p - target)) + 2e-6 * beta
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 2e-6 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        while loss(beta - step) > loss(beta) and np.abs(step).max() > 1e-9:
            step /= 2
        beta = beta - step
    return float(beta[0]), float(beta[1])


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    rows_per_class: int = TRAINING_ROWS_PER_CLASS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit on up to ``rows_per_class`` labelled documents a class; every fifth only calibrates.

    Without labels of both classes all probabilities are 0.5, so that only the counts decide.
    """
    sample = hashed_text.labelled_sample(documents, labels, label_column, rows_per_class, id_column, text_column)
    fitted = hashed_text.fit_grades([row for i, row in enumerate(sample) if i % 5], decay=1e-3)
    held = sample[::5]
    if len(fitted.levels) < 2 or not held:
        return QualityModel(fitted.weights, 1.0, 0.0)
    score = np.array([fitted.weights[at] @ value for _, at, value in held])
    slope, shift = calibrate(score, np.array([g == fitted.levels[-1] for g, _, _ in held]))
    del sample, held
    release_memory()
    return QualityModel(fitted.weights, slope, shift)


def apply_quality_rules(
    documents: DataFrame,
    model: QualityModel,
    *,
    text_column: str = "text",
    min_probability: float = MIN_PROBABILITY,
    carry: list[str] | None = None,
) -> DataFrame:
    """Every document with its counts, ``base_failed``, ``probability`` of being good and ``kept``.

    Null, empty and very short texts fail the counts; repeated rows are judged alike; an empty table
    gives an empty result; input columns named like an added one are replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def measure(column: pa.Array) -> list[np.ndarray]:
        counts = text_measures(column)
        failed = (counts[0] < MIN_WORDS) | (100 * counts[4] > MAX_REPEATED_PERCENT * counts[0])
        probability = sent.value.probability(column)
        return [*counts, failed, probability, ~failed & (probability >= min_probability)]

    columns = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, probability double, kept boolean"
    )
    return map_texts(documents, text_column, columns, measure, carry)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all ``documents`` by a model trained on ``labels``: counts, probability and verdict of each."""
    documents = load(spark, tables_dir, "documents")
    model = train_quality_model(documents, load(spark, tables_dir, "labels"))
    return apply_quality_rules(documents, model, carry=["doc_id"])
