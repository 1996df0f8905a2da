"""Language identification in two steps: the family, then the language within it.

Families are told apart by one linear classifier for each pair, and so are the closely
related languages of a family. All are support vector machines on byte n-grams, fitted
on a bounded sample of documents whose language is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deluge.llm.encoding import slices
from deluge.llm.linear import DIMENSIONS, fit_rows, gram_counts, margins, sample
from deluge.session import bound_batches

#: Languages by family. One that is missing here is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "pt", "it", "ro", "ca"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"],
}

#: Documents of each language that the classifiers are fitted on, at most about.
SAMPLE = 600

UNKNOWN = "und"


def _features(texts: pa.Array) -> np.ndarray:
    x = np.sqrt(gram_counts(texts, lower=True))
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


class PairwiseClassifier:
    """One linear classifier for each pair of labels; the label with the most wins is taken."""

    def __init__(self, x: np.ndarray, rows: np.ndarray, labels: np.ndarray):
        """Fit on some rows of a table (see `fit_rows`) and their labels."""
        self.labels = sorted(set(labels.tolist()))
        self.pairs = []
        for i, j in combinations(range(len(self.labels)), 2):
            own = np.isin(labels, [self.labels[i], self.labels[j]])
            y = np.where(labels[own] == self.labels[i], 1.0, -1.0)
            self.pairs.append((i, j, fit_rows(x, rows[own], y, cost=10.0)))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Labels and their confidence, the mean share that the label gets in its pairs."""
        won = np.zeros((len(x), len(self.labels)))
        for i, j, weights in self.pairs:
            share = 1 / (1 + np.exp(-3 * np.clip(margins(x, weights), -10, 10)))
            won[:, i] += share
            won[:, j] += 1 - share
        best = won.argmax(axis=1)
        score = won[np.arange(len(x)), best] / (len(self.labels) - 1) if self.pairs else np.ones(len(x))
        return np.array(self.labels, object)[best], score


class LanguageModel:
    """A classifier of families and, for each family with several languages, one of these."""

    def __init__(self, x: np.ndarray, langs: np.ndarray):
        family_of = {lang: family for family, members in FAMILIES.items() for lang in members}
        families = np.array([family_of.get(lang, lang) for lang in langs], object)
        rows = np.arange(len(x))
        self.families = PairwiseClassifier(x, rows, families)
        self.within = {f: PairwiseClassifier(x, rows[families == f], langs[families == f]) for f in self.families.labels}

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        x = _features(texts)
        families, score = self.families.predict(x)
        langs = np.full(len(x), UNKNOWN, object)
        for family, classifier in self.within.items():
            own = families == family
            if own.any():
                langs[own], inner = classifier.predict(x[own])
                score[own] *= inner
        return langs, score


def fit(docs: DataFrame, size: int = SAMPLE) -> LanguageModel | None:
    """Fit on about `size` documents per language; None if no document's language is known."""
    bound_batches(docs.sparkSession)
    rows = sample(docs.where("lang is not null and text is not null").select("doc_id", "lang", "text"), "lang", size)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text", 1_000_000)):
            x = _features(part["text"])
            places = [np.flatnonzero(row) for row in x]  # a text has few of the features
            yield pa.RecordBatch.from_arrays(
                [part["lang"], pa.array([p.astype(np.uint16).tobytes() for p in places], pa.binary()),
                 pa.array([row[p].tobytes() for row, p in zip(x, places)], pa.binary())], names=["lang", "places", "values"])

    found = rows.mapInArrow(features, "lang string, places binary, values binary").toArrow()
    if not found.num_rows:
        return None
    x = np.zeros((found.num_rows, DIMENSIONS + 1), np.float32)
    x[:, -1] = 1
    for row, places, values in zip(x, found["places"], found["values"]):
        row[np.frombuffer(places.as_buffer(), np.uint16)] = np.frombuffer(values.as_buffer(), np.float32)
    return LanguageModel(x, np.array(found["lang"].to_pylist(), object))


def predicted(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The documents with lang_pred and score (0 to 1).

    Texts that are null or have no letter get `und` with score 0.
    """
    schema = docs.drop("lang_pred", "score").schema.add("lang_pred", "string").add("score", "double")
    names = schema.names[:-2]
    if model is None:
        return docs.select(*names, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # some weights, whatever the input

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text", 1_000_000)):
            langs, score = shared.value.predict(part["text"])
            letters = pc.fill_null(pc.match_substring_regex(part["text"], r"\pL"), False).to_numpy(zero_copy_only=False)
            langs[~letters], score[~letters] = UNKNOWN, 0.0
            yield pa.RecordBatch.from_arrays([*(part[c] for c in names), pa.array(langs, pa.string()), pa.array(score)],
                                             names=[*names, "lang_pred", "score"])

    return docs.select(names).mapInArrow(predict, schema)


def remainder(parts: int) -> Column:
    """A fixed split of documents by the CRC-32 of their doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from fitting.

    Returns doc_id, held_out, lang_pred and score.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit(docs.where(remainder(4) != 2))
    return predicted(docs.select("doc_id", "text"), model).select(
        "doc_id", (remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told; those without a letter go.

    If no document's language is known, there is nothing to tell it by, and all others stay.
    """
    columns, model = docs.columns, fit(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\pL"))
    return predicted(docs, model).where(F.col("lang_pred") != UNKNOWN).select(columns)
