"""Text quality by naive Bayes features in a support vector machine.

Whether a text has an n-gram is scaled by how much more often good texts have it than
bad ones (the log-count ratio). A linear hinge-loss model is fitted on these features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deluge.llm.encoding import slices
from deluge.llm.language import remainder
from deluge.llm.linear import DIMENSIONS, fit_hinge, gram_counts, margins, sample

#: Labelled documents of each class that the model is fitted on, at most about.
SAMPLE = 2000


def _present(texts: pa.Array) -> np.ndarray:
    return gram_counts(texts, lower=False) > 0


class QualityModel:
    """Scores texts from 0 to 1; without examples of both classes every text gets the class that there is."""

    def __init__(self, present: np.ndarray, good: np.ndarray):
        self.only = None if good.any() and not good.all() else float(good.all())
        if self.only is None:
            p, q = (1 + present[own].sum(axis=0) for own in (good, ~good))
            self.ratio = np.log((p / p.sum()) / (q / q.sum())).astype(np.float32)
            # So that an average text has length 1, whatever the number of examples.
            self.ratio /= max(np.sqrt(np.mean(present @ self.ratio ** 2)), 1e-9)
            self.weights = fit_hinge(self._scaled(present), np.where(good, 1.0, -1.0), cost=5.0)

    def _scaled(self, present: np.ndarray) -> np.ndarray:
        return present * self.ratio

    def score(self, texts: pa.Array) -> np.ndarray:
        if self.only is not None:
            return np.full(len(texts), self.only)
        return 1 / (1 + np.exp(-2 * np.clip(margins(self._scaled(_present(texts)), self.weights), -15, 15)))


def fit(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> QualityModel:
    """Fit on about `size` labelled documents per class (labels: doc_id, quality 0 or 1)."""
    chosen = sample(labels.where("quality is not null").select("doc_id", "quality"), "quality", size)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text", 1_000_000)):
            x = [np.packbits(row).tobytes() for row in _present(part["text"])]
            yield pa.RecordBatch.from_arrays([part["quality"].cast(pa.int32()), pa.array(x, pa.binary())],
                                             names=["quality", "x"])

    found = rows.mapInArrow(features, "quality int, x binary").toArrow()
    bits = np.frombuffer(b"".join(found["x"].to_pylist()), np.uint8).reshape(found.num_rows, DIMENSIONS // 8)
    return QualityModel(np.unpackbits(bits, axis=1).astype(bool), found["quality"].to_numpy() == 1)


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Each document's doc_id and score; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # some weights, whatever the input

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text", 1_000_000)):
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(shared.value.score(part["text"]), pa.float64())],
                                             names=["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(score, "doc_id long, score double")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; a third of the labels is held out from fitting.

    Returns doc_id, held_out, score and predicted (1: good).
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit(docs, labels.where(remainder(3) != 1))
    return scored(docs, model).select("doc_id", (remainder(3) == 1).alias("held_out"), "score",
                                      (F.col("score") >= 0.5).cast("int").alias("predicted"))
