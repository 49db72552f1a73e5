"""Quality grades by ordinal cumulative-link regression on hashed text.

Raters give documents one of several ordered grades.  One weight vector is
shared by all grades; ordered thresholds cut its score into grades:
``P(grade >= k) = sigmoid(score - threshold_k)``.  The result is an expected
grade for ranking and a tail probability for selection.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.features import (
    descend,
    held_out,
    in_blocks,
    ngram_features,
    pick_rows,
    training_vectors,
)

DIMS, ORDERS = 4096, (1, 2, 3)
#: Most rated documents per grade that the model learns from.
PER_GRADE = 1500
#: A document is kept if it reaches the least usable grade at this probability.
USABLE_GRADE, MIN_TAIL = 1, 0.3


@dataclass(frozen=True)
class GradeModel:
    grades: np.ndarray        # the distinct grades, ascending
    weights: np.ndarray       # one per feature
    thresholds: np.ndarray    # one per step between grades, ascending

    def tails(self, texts: list[str | None]) -> np.ndarray:
        """``P(grade >= g)`` of each text for every grade ``g`` but the lowest."""
        score = ngram_features(texts, DIMS, ORDERS) @ self.weights
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def fit_grade_model(x: np.ndarray, grade: np.ndarray, rated: dict[float, int] | None = None,
                    penalty: float = 1e-5) -> GradeModel:
    """Fit weights and thresholds together by the likelihood of the given grades.

    The thresholds are kept in order by fitting the logarithms of the gaps
    between them.  Grades count alike, and the thresholds are then moved to
    the shares that the grades have among all rated documents.  ``rated`` is
    the number of these by grade; without it, ``grade`` holds all of them.
    """
    grades, k = np.unique(np.asarray(grade, float), return_inverse=True)
    steps = len(grades) - 1
    if steps < 1:
        return GradeModel(grades, np.zeros(x.shape[1], np.float32), np.zeros(0))
    number = np.array([rated[g] for g in grades]) if rated else np.bincount(k)
    share = number / number.sum()
    weight = (1 / np.bincount(k))[k] / len(grades)
    dims = x.shape[1]

    def cuts(w: np.ndarray) -> np.ndarray:
        return w[dims] + np.concatenate([[0.0], np.cumsum(np.exp(w[dims + 1:]))])

    def gradient(w: np.ndarray) -> np.ndarray:
        edge = np.concatenate([[-np.inf], cuts(w), [np.inf]])
        score = x @ w[:dims].astype(np.float32)
        with np.errstate(over="ignore"):
            below, above = (1 / (1 + np.exp(score - edge[k + i])) for i in (0, 1))
        inside = np.maximum(above - below, 1e-9)
        low, high = below * (1 - below) / inside, above * (1 - above) / inside
        by_score = weight * (high - low)
        by_cut = np.array([(weight * low)[k == i + 1].sum() - (weight * high)[k == i].sum()
                           for i in range(steps)])
        gaps = np.exp(w[dims + 1:]) * np.cumsum(by_cut[::-1])[::-1][1:]
        return np.concatenate([x.T @ by_score.astype(np.float32) + penalty * w[:dims],
                               [by_cut.sum()], gaps])

    w = descend(gradient, np.zeros(dims + steps), 250, 0.3)
    above = np.cumsum(share[::-1])[::-1][1:]
    even = np.arange(steps, 0, -1) / len(grades)
    moved = cuts(w) - np.log(above / (1 - above)) + np.log(even / (1 - even))
    return GradeModel(grades, w[:dims].astype(np.float32), np.maximum.accumulate(moved))


def ratings(labels: DataFrame) -> DataFrame:
    """Grades of rated documents: 0 unusable, 1 usable but abusive, 2 good.

    Rows without a quality label give no grade.
    """
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0)
                         .when(F.col("quality") == 1, F.when(F.col("toxic") == 1, 1).otherwise(2))
                         .alias("grade"))


def train(documents: DataFrame, graded: DataFrame, per_grade: int = PER_GRADE) -> GradeModel:
    """Learn from ``graded(doc_id, grade)`` rows that are not held out.

    At most ``per_grade`` documents of each grade are used for the weights.
    All rows count for the shares of the grades, so a probability means the
    same at every size of the input.
    """
    known = graded.where(~held_out() & F.col("grade").isNotNull())
    rated = {float(grade): n for grade, n in known.groupBy("grade").count().collect()}
    picked = pick_rows(known, "grade", per_grade)
    return fit_grade_model(*training_vectors(documents, picked, DIMS, ORDERS), rated)


def predict(spark: SparkSession, model: GradeModel, text: str = "text",
            usable: float = USABLE_GRADE) -> Column:
    """``struct(expected_grade, tail_probability)`` of a text column.

    The tail is the probability of at least the grade ``usable``.  Null and
    empty texts have no features and get the lowest grade with tail 0.  A
    model of a single grade gives that grade to every other text.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("expected_grade double, tail_probability double")
    def grade(texts: pa.Array) -> pa.Array:
        expected, tail = [np.zeros(0)], [np.zeros(0)]
        m = shared.value
        for block in in_blocks(texts):
            blank = np.array([not (t and t.strip()) for t in block], bool)
            if not len(m.grades):
                expected.append(np.full(len(block), np.nan))
                tail.append(np.where(blank, 0.0, 1.0))
                continue
            p = np.hstack([np.ones((len(block), 1)), m.tails(block)])
            mean = m.grades[0] + p[:, 1:] @ np.diff(m.grades)
            reach = np.searchsorted(m.grades, usable)
            expected.append(np.where(blank, m.grades[0], mean))
            tail.append(np.where(blank, 0.0, p[:, reach] if reach < p.shape[1] else 0.0))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(expected)), pa.array(np.concatenate(tail))],
            ["expected_grade", "tail_probability"])

    return grade(F.col(text))


def grade_documents(documents: DataFrame, graded: DataFrame) -> DataFrame:
    """Grades of every document, one row per input row.

    Returns ``doc_id, held_out, expected_grade, tail_probability, selected``.
    """
    found = predict(documents.sparkSession, train(documents, graded))
    return (documents.select("doc_id", held_out().alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", "found.expected_grade", "found.tail_probability",
                    (F.col("found.tail_probability") >= MIN_TAIL).alias("selected")))


def keep_usable(documents: DataFrame, graded: DataFrame) -> DataFrame:
    """Documents that probably reach the usable grade; all columns stay as they are."""
    found = predict(documents.sparkSession, train(documents, graded))
    return documents.where(found["tail_probability"] >= MIN_TAIL)


def document_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality grades of the ``documents`` table, learned from ``labels``."""
    return grade_documents(spark.read.parquet(f"{source_dir}/documents.parquet"),
                           ratings(spark.read.parquet(f"{source_dir}/labels.parquet")))
