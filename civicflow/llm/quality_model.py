"""Text quality by regularised quadratic discriminant analysis.

Statistics of a text are transformed so that they are roughly normal within each class. Each
class gets its mean and its covariance, shrunk towards its diagonal; a text's score is the
probability that follows from the difference of the two log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.llm.buffers import RangeHashes, frugal, row_groups, text_bytes

SHRINKAGE = 0.1
#: Added to every variance: a statistic that never varied in a class must not decide alone.
FLOOR = 0.05
SYMBOLS = b"#*$%&|<>{}[]\\^~=_@"


def _flags(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_SPACES, _SYMBOLS, _ENDS = _flags(b" \t\n\v\f\r"), _flags(SYMBOLS), _flags(b".!?")
_UPPER, _DIGITS = _flags(bytes(range(65, 91))), _flags(b"0123456789")
_OTHER_MARKS = _flags(b",;:'\"()-/")


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of transformed statistics per text; an empty text has those of zero counts."""
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    inside = ~_SPACES[data]
    before = np.concatenate([[False], inside[:-1]])
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    stops = np.flatnonzero(inside & (np.concatenate([~inside[1:], [True]]) | _ends_at(offsets, len(data)))) + 1

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return np.diff(sums[offsets]).astype(float)

    def marked(places: np.ndarray) -> np.ndarray:
        flags = np.zeros(len(data), bool)
        flags[places] = True
        return flags

    words = total(marked(starts))
    hashes = RangeHashes(data).of(starts, stops)
    same = np.concatenate([[False], hashes[1:] == hashes[:-1]]) if len(starts) else np.zeros(0, bool)
    # Upper-case letters of two bytes: those of Latin-1 after the byte C3.
    accented = np.concatenate([[False], (data[:-1] == 0xC3) & (data[1:] < 0x9F)]) if len(data) else np.zeros(0, bool)
    letters = total(inside & ~_SYMBOLS[data] & ~_DIGITS[data] & ~_ENDS[data] & ~_OTHER_MARKS[data] & ((data & 0xC0) != 0x80))

    def share(count: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.log((count + 0.5) / (of + 5))

    return np.column_stack(
        [
            np.log1p(words),
            np.log((letters + 5) / (words + 1)),
            share(total(_SYMBOLS[data]), words),
            share(total(_UPPER[data]) + total(accented), letters),
            share(total(_DIGITS[data]), letters),
            share(total(marked(stops - 1) & _ENDS[data]), words),
            share(total(data == ord("!")), words),
            share(total(_OTHER_MARKS[data]), words),
            share(total(marked(starts[same])), words),
            share(total(data == ord("\n")), words),
        ]
    )


def _ends_at(offsets: np.ndarray, size: int) -> np.ndarray:
    last = np.zeros(size, bool)
    last[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = True
    return last


def _in_groups(column: pa.Array, of) -> np.ndarray:
    data, offsets = text_bytes(column)
    parts = [of(text_features(data, offsets[a : b + 1])) for a, b in row_groups(offsets)]
    return np.concatenate(parts) if parts else np.zeros((0,))


@dataclass(frozen=True)
class Discriminant:
    """Per class (0 and 1) its log share, mean, inverse Cholesky factor and log determinant."""

    shares: tuple[float, float]
    means: np.ndarray
    factors: np.ndarray
    determinants: tuple[float, float]

    def scores(self, features: np.ndarray) -> np.ndarray:
        density = []
        for k in (0, 1):
            distance = (((features - self.means[k]) @ self.factors[k].T) ** 2).sum(axis=1)
            density.append(self.shares[k] - 0.5 * (distance + self.determinants[k]))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -50, 50)))


def fit(labelled: DataFrame, features: str = "features", label: str = "label") -> Discriminant:
    """The discriminant of all rows with a label of 0 or 1.

    The class sums are computed by Spark; the driver gets one row per class. A class without rows
    takes the other's form, so that every score is the smoothed share of label 1.
    """
    size = len(text_features(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0])
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    x = [F.col(features)[i] for i in range(size)]
    sums = labelled.filter(F.col(label).isin(0, 1)).groupBy(label).agg(
        F.count("*").alias("n"),
        F.array(*[F.sum(v) for v in x]).alias("first"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("second"),
    )
    found = {row[label]: row for row in sums.collect()}
    counts = [found[k]["n"] if k in found else 0 for k in (0, 1)]
    means, factors, determinants = [], [], []
    for k in (0, 1):
        row = found.get(k) or found.get(1 - k)
        mean, covariance = np.zeros(size), np.eye(size)
        if row:
            mean, second = np.array(row["first"]) / row["n"], np.zeros((size, size))
            for (i, j), value in zip(pairs, row["second"]):
                second[i, j] = second[j, i] = value / row["n"]
            covariance = second - np.outer(mean, mean)
        diagonal = np.diag(np.maximum(np.diag(covariance), 0) + FLOOR)
        factor = np.linalg.cholesky((1 - SHRINKAGE) * (covariance + FLOOR * np.eye(size)) + SHRINKAGE * diagonal)
        means.append(mean)
        factors.append(np.linalg.inv(factor))
        determinants.append(2 * float(np.log(np.diag(factor)).sum()))
    shares = tuple(float(np.log((c + 1) / (sum(counts) + 2))) for c in counts)
    return Discriminant(shares, np.array(means), np.array(factors), tuple(determinants))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def feature_column(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    def found(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for text in columns:
            yield pa.array(list(_in_groups(text, lambda features: features)), pa.list_(pa.float64()))

    yield from frugal(found)(texts)


def score_column(model: Discriminant, text: Column) -> Column:
    """Probability that a text has label 1."""

    def found(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(_in_groups(column, model.scores), pa.float64())

    @F.arrow_udf("double")
    def scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from frugal(found)(columns)

    return scores(text)


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """``row`` (the input row, whatever its columns) and ``score``, the chance of a good text.

    ``labels`` has ``key`` and ``label`` (1 good, 0 bad; others are ignored) for some of the texts,
    which are the ones learned from; only the text itself enters a score. Empty and NULL texts are
    scored as texts without words. Without any labels every score is 0.5.
    """
    known = labels.select(F.col(key).alias("known"), F.col(label).alias("label"))
    seen = docs.select(F.col(key).alias("key"), feature_column(F.col(text)).alias("features"))
    model = fit(seen.join(known, F.col("key") == F.col("known")))
    return docs.select(F.struct("*").alias("row"), score_column(model, F.col(text)).alias("score"))
