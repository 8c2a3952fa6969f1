"""Document quality by a regularised quadratic discriminant.

Each text is described by a few statistics, transformed so that each class is
roughly normal. Per class the mean and covariance are computed by Spark over all
labelled documents; the covariance is shrunk towards a multiple of the identity
matrix. A document's score is the probability of the good class, from the
difference of the two log densities. The Mahalanobis distances in them use the
inverse Cholesky factors, which are computed once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from topicforge.session import shared_dir

#: Shares of the bytes or words of a text, then sizes.
SHARES = ("capitals", "digits", "points", "symbols", "blanks", "distinct_words", "short_words",
          "plain_words", "repeated_lines", "packed")
SIZES = ("word_length", "line_words")
NAMES = (*SHARES, *SIZES)
#: Weight of the spherical covariance in each class.
SHRINKAGE = 0.05

#: Values in ordinary prose, and the bytes, words or lines of it that are added
#: to each text: a short text then needs strong signs to stand out.
_PROSE = np.array([0.02, 0.002, 0.03, 0.0005, 0.16, 0.9, 0.3, 0.8, 0.01, 0.5, 5.5, 40])
_ADDED = np.array([60, 60, 60, 60, 60, 15, 15, 15, 2, 150, 15, 1])

_POINTS = np.frombuffer(b".,;:!?'\"()-", np.uint8)
_LETTERS = np.array([chr(c).isalpha() or c > 127 for c in range(128)] + [True] * 128)


def statistics(text: str | None) -> np.ndarray:
    """The transformed statistics of a whole text. Null and empty texts have
    the values of ordinary prose."""
    data = (text or "").encode()
    words, lines = data.split(), data.split(b"\n")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    points, blanks, digits = counts[_POINTS].sum(), counts[[9, 10, 13, 32]].sum(), counts[48:58].sum()
    symbols = len(data) - counts[_LETTERS].sum() - points - blanks - digits
    found = np.array([
        counts[65:91].sum(), digits, points, symbols, blanks,
        len(set(words)), (lengths < 4).sum(), sum(map(bytes.isalpha, words)),
        len(lines) - len(set(lines)), min(len(data), len(zlib.compress(data, 1))),
        lengths.sum(), len(words)])
    of = np.repeat([len(data), len(words), len(lines), len(data), len(words), len(lines)], [5, 3, 1, 1, 1, 1])
    values = (found + _ADDED * _PROSE) / (of + _ADDED)
    shares, sizes = np.split(values, [len(SHARES)])
    return np.concatenate([np.log((shares + 0.002) / (1.002 - shares)), np.log1p(sizes)])


def describe(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, *NAMES)`` for every row."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = np.array([statistics(text) for text in frame["text"]]).reshape(-1, len(NAMES))
            yield pd.concat([frame[["id"]].reset_index(drop=True), pd.DataFrame(found, columns=NAMES)], axis=1)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(docs.dtypes)[id_col]
    return (rows.mapInPandas(run, f"id {kind}, " + ", ".join(f"{name} double" for name in NAMES))
            .withColumnRenamed("id", id_col))


@dataclass(frozen=True)
class Normal:
    """One class: its share of the labelled documents, mean, inverse Cholesky
    factor of the covariance, and half the covariance's log determinant."""

    share: float
    mean: np.ndarray
    factor: np.ndarray
    half_log_det: float

    @classmethod
    def of(cls, share: float, mean: np.ndarray, covariance: np.ndarray) -> Normal:
        size = len(mean)
        round_ = np.eye(size) * max(np.trace(covariance) / size, 1e-3)
        lower = np.linalg.cholesky((1 - SHRINKAGE) * covariance + SHRINKAGE * round_)
        return cls(share, mean, np.linalg.inv(lower), float(np.log(np.diag(lower)).sum()))

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        distances = (((rows - self.mean) @ self.factor.T) ** 2).sum(axis=1)
        return np.log(self.share) - self.half_log_det - distances / 2


def fit(labelled: DataFrame, label_col: str = "label") -> dict[int, Normal]:
    """The classes 0 and 1 from rows with the statistics and a label. Rows with
    another label or none are left out. A class without rows is missing."""
    pairs = [(a, b) for i, a in enumerate(NAMES) for b in NAMES[i:]]
    sums = (labelled.where(F.col(label_col).isin(0, 1)).groupBy(F.col(label_col).alias("label"))
            .agg(F.count(F.lit(1)).alias("n"), *(F.avg(a).alias(f"mean_{a}") for a in NAMES),
                 *(F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs)).collect())
    total, classes = sum(row["n"] for row in sums), {}
    for row in sums:
        covariance = np.zeros((len(NAMES),) * 2)
        for a, b in pairs:
            i, j = NAMES.index(a), NAMES.index(b)
            covariance[i, j] = covariance[j, i] = row[f"{a}_{b}"]
        classes[row["label"]] = Normal.of(row["n"] / total, np.array([row[f"mean_{a}"] for a in NAMES]), covariance)
    return classes


def good_probability(classes: dict[int, Normal], rows: np.ndarray) -> np.ndarray:
    """Probability of class 1. With one class only, that class is certain;
    without any, both are as likely."""
    if len(classes) < 2:
        return np.full(len(rows), float(next(iter(classes), 0.5)))
    apart = classes[1].log_density(rows) - classes[0].log_density(rows)
    return 1 / (1 + np.exp(-np.clip(apart, -500, 500)))


def score_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` for every row of ``docs``, null and empty texts
    included: the probability that its quality is good (label 1). The classes are
    learned from the rows of ``labels`` that have a document; labels that repeat
    count as often as they occur. Columns other than those named play no part and
    aren't carried, so none can clash."""
    shared_dir(docs.sparkSession)
    described = describe(docs, id_col, text_col).checkpoint()
    classes = fit(described.join(labels.select(id_col, F.col(label_col).alias("label")), id_col))

    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(good_probability(classes, np.column_stack(columns)))

    return described.select(id_col, pandas_udf(score, "double")(*NAMES).alias("score"))
