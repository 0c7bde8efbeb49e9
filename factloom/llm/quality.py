"""A document quality classifier: regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics.  For either
class the mean and a shrunken covariance describe how those vectors lie; a
text scores by the difference of the two log densities, each taken from a
Mahalanobis distance with the covariance's Cholesky factor, which is
computed once.  Spark sums the moments of all labelled texts, so fitting
reads any number of them and only a few hundred sums reach the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = b"0123456789"
_SPACE = b" \t\n\x0b\x0c\r"
_STOPS = b".,;:!?'\"()-"
_OTHER = bytes(b for b in range(33, 127) if b not in _UPPER + _LOWER + _DIGITS + _STOPS)
_LINE = re.compile(rb"[^\n]+")

STATISTICS = (
    "words", "word_length", "different_words", "repeated_neighbours", "upper", "digits", "symbols",
    "exclamations", "line_length", "repeated_lines",
)


def statistics(text: str | None) -> list[float]:
    """The vector of ``STATISTICS`` of one whole text; null counts as empty.

    Counts enter as logarithms and shares as square roots, which brings
    their distributions nearer to the normal shape the classifier assumes.
    """
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    lines = _LINE.findall(data)
    n, chars, rows = max(len(words), 1), max(len(data), 1), max(len(lines), 1)
    left = lambda kept: chars - len(data.translate(None, kept)) if data else 0
    same = sum(map(bytes.__eq__, words, words[1:]))
    return [
        np.log1p(len(words)), np.log1p(len(data) / n), np.sqrt(len(set(words)) / n) if words else 1.0,
        np.sqrt(same / n), np.sqrt(left(_UPPER) / chars), np.sqrt(left(_DIGITS) / chars),
        np.sqrt(left(_OTHER) / chars), np.sqrt(data.count(b"!") / chars), np.log1p(len(data) / rows),
        np.sqrt(1 - len(set(lines)) / rows) if lines else 0.0,
    ]


def text_statistics(text: Column) -> Column:
    """:func:`statistics` of a column of texts."""

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    return described(text)


@dataclass(frozen=True)
class QualityModel:
    """Means, inverse Cholesky factors and log-density offsets of classes 0 and 1."""

    means: np.ndarray
    whitening: np.ndarray
    offsets: np.ndarray

    def score(self, vectors: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``vectors``."""
        logs = [o - 0.5 * np.square((vectors - m) @ w.T).sum(axis=1)
                for m, w, o in zip(self.means, self.whitening, self.offsets, strict=True)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit_quality(labelled: DataFrame, shrinkage: float = 0.1, vector_col: str = "vector",
                label_col: str = "label") -> QualityModel:
    """Fit on all rows of ``labelled`` whose label is 0 or 1.

    ``shrinkage`` moves each class covariance towards the average variances
    of both classes.  A class without rows has the mean and the covariance of
    the other one, so every score is then the share of class 1.  Without any
    labelled row every score is 0.5.
    """
    d = len(STATISTICS)
    at = lambda i: F.col(vector_col)[i]
    sums = [F.sum(at(i)) for i in range(d)] + [F.sum(at(i) * at(j)) for i in range(d) for j in range(i, d)]
    rows = (labelled.where(F.col(label_col).isin(0, 1)).groupBy(F.col(label_col).cast("int").alias("label"))
            .agg(F.count("*").alias("n"), F.array(*sums).alias("sums")).collect())
    found = {r["label"]: (r["n"], np.array(r["sums"])) for r in rows}
    if not found:
        return QualityModel(np.zeros((2, d)), np.zeros((2, d, d)), np.zeros(2))
    counts = np.array([found.get(k, (0,))[0] for k in (0, 1)], dtype=float)
    means, covariances = [], []
    for k in (0, 1):
        n, values = found.get(k) or found[1 - k]
        mean, square = values[:d] / n, np.zeros((d, d))
        square[np.triu_indices(d)] = values[d:] / n
        means.append(mean)
        covariances.append(square + np.triu(square, 1).T - np.outer(mean, mean))
    share = (counts + 1) / (counts + 1).sum()
    pooled = np.diag(np.mean([np.diag(c) for c in covariances], axis=0) + 1e-4)
    whitening, offsets = [], []
    for k in (0, 1):
        factor = np.linalg.cholesky((1 - shrinkage) * covariances[k] + shrinkage * pooled)
        whitening.append(np.linalg.inv(factor))
        offsets.append(np.log(share[k]) - np.log(np.diag(factor)).sum())
    return QualityModel(np.array(means), np.array(whitening), np.array(offsets))


def quality_score(vector: Column, model: QualityModel) -> Column:
    """Probability, by ``model``, that a text of these statistics is of class 1."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(np.stack(batch.to_numpy())) if len(batch) else [], dtype=float)

    return scores(vector)
