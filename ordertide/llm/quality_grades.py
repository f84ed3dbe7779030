"""Quality classifier: expected grade of a document from an ordinal regression on graded ratings.

Grades share one set of hashed-text weights and differ only in ordered thresholds, so the model gives
both an expected grade and the probability of reaching the top one, which selects documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm import hashed_text
from ordertide.llm.tables import map_texts
from ordertide.session import load

#: Labelled documents of each grade that the model is fitted on.
TRAINING_ROWS_PER_GRADE = 3000
MIN_TOP_PROBABILITY = 0.5


def rating(quality: str = "quality", toxic: str = "toxic") -> Column:
    """Grade of a labelled document: 0 poor, 1 well written but toxic, 2 good; null without a quality label."""
    return F.when(F.col(quality) == 0, 0).when(F.col(quality) == 1, F.when(F.col(toxic) == 1, 1).otherwise(2))


def train_grades(
    documents: DataFrame,
    ratings: DataFrame,
    *,
    grade_column: str = "grade",
    rows_per_grade: int = TRAINING_ROWS_PER_GRADE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> hashed_text.GradeModel:
    """Fit the cumulative-link model on up to ``rows_per_grade`` rated documents of each grade."""
    sample = hashed_text.labelled_sample(documents, ratings, grade_column, rows_per_grade, id_column, text_column)
    return hashed_text.fit_grades(sample, decay=1e-4)


def grade_documents(
    documents: DataFrame,
    model: hashed_text.GradeModel,
    *,
    text_column: str = "text",
    min_top_probability: float = MIN_TOP_PROBABILITY,
    carry: list[str] | None = None,
) -> DataFrame:
    """Every document with ``expected_grade``, ``top_probability`` and ``kept`` (top grade likely enough).

    Null and empty texts get the lowest grade.  With a single grade in training, all documents
    have that grade and are kept.  Input columns named like an added one are replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def measure(column: pa.Array) -> list[np.ndarray]:
        model = sent.value
        tails = model.tails(hashed_text.scores(column, model.weights))
        tails[pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False) == 0] = 0
        expected = model.levels[0] + tails @ np.diff(model.levels).astype(float)
        top = tails[:, -1] if tails.shape[1] else np.ones(len(column))
        return [expected, top, top >= min_top_probability]

    return map_texts(
        documents, text_column, "expected_grade double, top_probability double, kept boolean", measure, carry
    )


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade all ``documents`` by a model of the ratings that ``labels`` imply."""
    documents = load(spark, tables_dir, "documents")
    ratings = load(spark, tables_dir, "labels").select("doc_id", rating().alias("grade"))
    return grade_documents(documents, train_grades(documents, ratings), carry=["doc_id"])
