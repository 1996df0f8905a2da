"""Linear classifiers on hashed byte n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashed features: byte runs of one, two and three share them.
DIMENSIONS = 8192

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def gram_counts(texts: pa.Array, lower: bool) -> np.ndarray:
    """How often each hashed run of 1 to 3 bytes occurs in each text; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    data = _LOWER[data] if lower else data.astype(np.uint32)
    runs, codes = [], np.zeros(len(data), np.uint32)
    for n in range(3):
        codes = codes[:len(data) - n] * np.uint32(257) + data[n:] + np.uint32(1)
        runs.append((codes * np.uint32(2654435761) >> np.uint32(19)).astype(np.int64))
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    cuts = (offsets - offsets[0]).tolist()
    for row, (a, b) in enumerate(zip(cuts, cuts[1:])):
        for n, codes in enumerate(runs):
            if b - n > a:
                out[row] += np.bincount(codes[a:b - n], minlength=DIMENSIONS)
    return out


def fit_hinge(x: np.ndarray, y: np.ndarray, cost: float = 1.0, epochs: int = 15) -> np.ndarray:
    """Weights (the last one the bias) that minimise the hinge loss, by dual coordinate descent; y is 1 or -1."""
    return fit_rows(np.hstack([x, np.ones((len(x), 1), np.float32)]), np.arange(len(x)), y, cost, epochs)


def fit_rows(x: np.ndarray, rows: np.ndarray, y: np.ndarray, cost: float = 1.0, epochs: int = 15) -> np.ndarray:
    """`fit_hinge` on some rows of a table, without a copy of them. Its last column is 1, for the bias."""
    weights, alpha = np.zeros(x.shape[1], np.float32), np.zeros(len(rows))
    squares, order = np.einsum("ij,ij->i", x, x)[rows], np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            row = x[rows[i]]
            step = np.clip(alpha[i] - (y[i] * (row @ weights) - 1) / squares[i], 0, cost) - alpha[i]
            if step:
                alpha[i] += step
                weights += np.float32(step * y[i]) * row
    return weights


def margins(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def sample(rows: DataFrame, label: str, size: int) -> DataFrame:
    """About `size` rows of each label, or all it has, chosen by a hash of doc_id."""
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == value, F.lit(min(1.0, size / n))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
