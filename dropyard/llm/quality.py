"""Quality grades by ordinal cumulative-link regression over hashed text.

One weight per hashed feature gives a text a single position, and ordered
thresholds cut that line into grades: P(grade <= k) = sigmoid(threshold_k - position).
Features are letter patterns (case and symbols, not the letters themselves) and
words said again at once, so the grade follows how a text is written rather than
what it is about.
"""

from __future__ import annotations

import operator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

FEATURES = 4096
#: Graded texts used for fitting, the first by a hash of their id.
SAMPLE = 5_000


@lru_cache(maxsize=1)
def _shapes() -> np.ndarray:
    """Shape of each UTF-16 unit: white space, small letter, capital, digit, or the character itself."""
    table = np.arange(65536) % 251 + 5
    for code in range(65536):
        c = chr(code)
        if c.isspace():
            table[code] = 1
        elif c.isupper():
            table[code] = 3
        elif c.isalpha():
            table[code] = 2
        elif c.isdigit():
            table[code] = 4
    return table.astype(np.uint32)


def text_features(text: str | None) -> np.ndarray:
    """Square roots of the shares of each hashed feature; an empty text has none."""
    text = text or ""
    shape = _shapes()[np.frombuffer(text.encode("utf-16-le", "replace"), np.uint16)]
    if not len(shape):
        return np.zeros(FEATURES, np.float32)
    counts = np.bincount(shape * np.uint32(2654435761) >> np.uint32(20), minlength=FEATURES)
    run = shape
    for size in (2, 3):
        run = run[:-1] * np.uint32(1000003) + shape[size - 1 :]
        counts += np.bincount(run * np.uint32(2654435761) >> np.uint32(20), minlength=FEATURES)
    words = text.split()
    again = sum(map(operator.eq, words, words[1:]))
    shares = counts / max(counts.sum(), 1)
    shares[0] += again / max(len(words), 1)
    return np.sqrt(shares).astype(np.float32)


class QualityModel:
    """``weights`` of the features and ``thresholds`` between ``grades`` in ascending order."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray, grades: list[int]):
        self.weights, self.thresholds, self.grades = weights, thresholds, grades

    def position(self, text: Column) -> Column:
        weights = self.weights

        @pandas_udf("double")
        def position(texts: pd.Series) -> pd.Series:
            return pd.Series([float(text_features(t) @ weights) for t in texts], dtype="float64")

        return position(text)

    def at_least(self, position: Column, grade: int) -> Column:
        """Probability of ``grade`` or a better one."""
        k = sum(g < grade for g in self.grades)
        if k == 0 or k == len(self.grades):
            return F.lit(float(k == 0))
        return 1 / (1 + F.exp(F.lit(float(self.thresholds[k - 1])) - position))

    def expected_grade(self, position: Column) -> Column:
        total = F.lit(float(self.grades[0]))
        for low, high in zip(self.grades, self.grades[1:]):
            total = total + (high - low) * self.at_least(position, high)
        return total


def fit_ordinal(x: np.ndarray, grade: np.ndarray, steps: int = 300, rate: float = 0.3, decay: float = 1e-4):
    """Weights and ordered thresholds that make grades 0 to max likeliest (Adam; each text weighs the same, so probabilities follow the grades' real shares)."""
    top = int(grade.max())
    weight = 1 / len(grade)
    params = np.concatenate([np.zeros(x.shape[1]), [-1.0], np.zeros(top - 1)])  # weights, first threshold, log gaps
    mean, square = np.zeros_like(params), np.zeros_like(params)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -40, 40)))
    for t in range(1, steps + 1):
        w, first, gaps = params[: x.shape[1]], params[x.shape[1]], np.exp(params[x.shape[1] + 1 :])
        cuts = np.concatenate([[-np.inf], first + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        at = x @ w.astype(x.dtype)
        upper, lower = sigmoid(cuts[grade + 1] - at), sigmoid(cuts[grade] - at)
        p = np.maximum(upper - lower, 1e-9)
        du, dl = upper * (1 - upper) / p * weight, lower * (1 - lower) / p * weight
        by_cut = np.bincount(grade, du, top + 1)[:top] - np.bincount(grade, dl, top + 1)[1:]
        grad = -np.concatenate([
            x.T @ (dl - du).astype(x.dtype) - decay * w,
            [by_cut.sum()],
            gaps * np.cumsum(by_cut[::-1])[::-1][1:],
        ])
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        params -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    first, gaps = params[x.shape[1]], np.exp(params[x.shape[1] + 1 :])
    return params[: x.shape[1]].astype(np.float32), first + np.concatenate([[0], np.cumsum(gaps)])


def fit_quality(documents: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on up to ``sample`` rated texts.

    ``documents`` has ``doc_id`` and ``text``, ``ratings`` has ``doc_id`` and an
    integer ``grade``, higher for better. Null grades are left out; a null text is
    an empty one. With fewer than two different grades every text gets the one
    there is (0 without ratings).
    """
    chosen = (
        ratings.where("grade is not null and doc_id is not null")
        .select("doc_id", F.col("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "grade")
        .limit(sample)
    )

    @pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t).astype(np.float16).tobytes() for t in texts], dtype=object)

    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", packed("text").alias("x")).toPandas()
    grades = sorted(int(g) for g in rows["grade"].unique())
    if len(grades) < 2:
        return QualityModel(np.zeros(FEATURES, np.float32), np.empty(0), grades or [0])
    x = np.frombuffer(b"".join(rows.pop("x")), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return QualityModel(*fit_ordinal(x, np.searchsorted(grades, rows["grade"].to_numpy())), grades)


def grade_documents(documents: DataFrame, model: QualityModel, good: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Expected grade of every whole text and the probability that it is at least ``good``.

    Returns ``doc_id``, ``expected_grade``, ``good_probability`` and ``kept`` (that
    probability is at least 0.5). A null text is graded as an empty one. Other
    columns play no part.
    """
    at = F.col("_position")
    return (
        documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
        .select("doc_id", model.position(F.col("_text")).alias("_position"))
        .select(
            "doc_id",
            model.expected_grade(at).alias("expected_grade"),
            model.at_least(at, good).alias("good_probability"),
            (model.at_least(at, good) >= 0.5).alias("kept"),
        )
    )
