"""Nearest neighbours of vectors by cosine, with partitions that are learned.

On a bounded sample, the graph of nearest neighbours is cut into balanced partitions that keep
neighbours together. A small network learns from it in which partitions a vector's neighbours
lie. It gives every vector its partition, and every query the few partitions that are searched,
as many as a held-out part of the sample needs. What is found there is ranked by exact cosines.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deluge.sources.sinks import write_fresh

#: Vectors that the partitions are learned from, at most about.
SAMPLE = 8192
PARTITIONS = 16
#: A partition has at least so many of a table's vectors on average; smaller tables have fewer partitions.
LEAST_ROWS = 64
#: Share of the true neighbours that the searched partitions hold, as measured on the held-out sample.
RECALL = 0.96
#: Vectors that one task compares with its queries at a time.
CHUNK = 50_000

_NEIGHBOURS = 10


def _near(x: np.ndarray, base: np.ndarray, k: int) -> np.ndarray:
    """The k nearest of `base` for each row; a row's own copy, if it has one there, counts."""
    blocks = (np.argpartition(-(x[i:i + 1024] @ base.T), k - 1, axis=1)[:, :k] for i in range(0, len(x), 1024))
    return np.concatenate(list(blocks))


def balanced_partitions(x: np.ndarray, near: np.ndarray, parts: int, rounds: int = 10) -> np.ndarray:
    """Cut the neighbour graph into partitions of at most 5% over the mean size.

    In each round, vectors move to the partition that most of their neighbours are in, and of
    similar ones to that with the nearest centre. Those that care most choose first.
    """
    n, room = len(x), -(-len(x) * 105 // (100 * parts))
    a, b = np.repeat(np.arange(n), near.shape[1]), near.ravel()
    part = np.argmax(x @ x[np.random.default_rng(0).choice(n, parts, replace=False)].T, axis=1)
    for _ in range(rounds):
        centres = np.zeros((parts, x.shape[1]), x.dtype)
        np.add.at(centres, part, x)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
        liking = 32 * (x @ centres.T)
        np.add.at(liking, (a, part[b]), 1)
        np.add.at(liking, (b, part[a]), 1)
        best = np.argsort(-liking, axis=1)
        ranked = np.take_along_axis(liking, best, 1)
        left = [room] * parts
        for i in np.argsort(ranked[:, min(1, parts - 1)] - ranked[:, 0], kind="stable"):
            part[i] = next(p for p in best[i] if left[p])
            left[part[i]] -= 1
    return part


class Router:
    """A network with one hidden layer that tells how likely a vector's neighbours lie in each partition."""

    def __init__(self, x: np.ndarray, shares: np.ndarray, hidden: int = 128, epochs: int = 10):
        rng, (_, d), parts = np.random.default_rng(0), x.shape, shares.shape[1]
        self.scale = np.float32(d ** 0.5)
        self.weights = [w.astype(np.float32) for w in (
            rng.normal(0, (2 / d) ** 0.5, (d, hidden)), np.zeros(hidden),
            rng.normal(0, hidden ** -0.5, (hidden, parts)), np.zeros(parts))]
        means, squares = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        batches = (b for _ in range(epochs) for b in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)))
        for step, batch in enumerate(batches, 1):  # Adam on the cross-entropy
            inner, scores = self._layers(x[batch])
            odds = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - shares[batch]) / len(batch)
            below = error @ self.weights[2].T * (inner > 0)
            slopes = [self.scale * x[batch].T @ below, below.sum(0), inner.T @ error, error.sum(0)]
            for w, mean, square, slope in zip(self.weights, means, squares, slopes):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                w -= 3e-3 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)

    def _layers(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.maximum(self.scale * x @ self.weights[0] + self.weights[1], 0)
        return inner, inner @ self.weights[2] + self.weights[3]

    def ranked(self, x: np.ndarray) -> np.ndarray:
        """Partitions for each vector of length 1, the most probable first."""
        return np.argsort(-self._layers(x)[1], axis=1, kind="stable")


def learned_router(x: np.ndarray, parts: int, recall: float = RECALL) -> tuple[Router, int]:
    """A router, and how many partitions a query needs for the recall asked for.

    The number is measured on a tenth of the sample that the router isn't fitted on.
    """
    held = np.arange(len(x)) % 10 == 9
    fit, base = x[~held], x[~held]
    near = _near(fit, base, min(_NEIGHBOURS + 1, len(base)))
    part = balanced_partitions(fit, near, parts)
    shares = np.zeros((len(fit), parts), np.float32)
    np.add.at(shares, (np.repeat(np.arange(len(fit)), near.shape[1]), part[near].ravel()), 1 / near.shape[1])
    router = Router(fit, shares)
    if not held.any():
        return router, parts
    home = router.ranked(base)[:, 0]
    found = home[_near(x[held], base, min(5, len(base)))]
    place = np.argsort(router.ranked(x[held]), axis=1)  # of each partition in a query's order
    needed = np.sort(np.take_along_axis(place, found, 1).ravel())
    return router, int(needed[min(int(len(needed) * recall), len(needed) - 1)]) + 1


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles, shorter ones filled up with zeros."""
    values, sizes = vectors.flatten().to_numpy(zero_copy_only=False), vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return (x / np.sqrt((x * x).sum(axis=1, keepdims=True))).astype(np.float32)


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, NaN or infinite component, and not all are zero."""
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda v: v != 0)


def _nearest(queries: np.ndarray, base: np.ndarray, ids: list[list[int]], k: int) -> Iterator[list[tuple[float, int]]]:
    """For each query the k nearest ids, as (-cosine, id) in order."""
    length = lambda x: np.sqrt((x * x).sum(axis=1))
    sizes, firsts = length(base), np.array([i[0] for i in ids])
    for q, size, rough in zip(queries, length(queries), queries @ (base / sizes[:, None]).T / length(queries)[:, None]):
        # Products of matrices round differently from row to row, so what comes close is computed again.
        close = np.flatnonzero(rough >= np.partition(rough, max(len(rough) - k, 0))[max(len(rough) - k, 0)] - 1e-9)
        scores = (base[close] * q).sum(axis=1) / (sizes[close] * size)
        best = np.lexsort((firsts[close], -scores))[:k]
        yield sorted((-float(scores[b]), i) for b in best for i in ids[close[b]])[:k]


def neighbours(vectors: DataFrame, queries: Column, k: int = 5, partitions: int = PARTITIONS) -> DataFrame:
    """The k nearest other rows of every row that `queries` holds for (vectors: vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the cosine; of equal scores the smaller
    vec_id comes first. Vectors without a direction take no part. Equal vectors are searched
    once, and only the k + 1 smallest ids of each can be an answer. Rows that repeat both id and
    vector count once; an id with several vectors asks for each. Null ids take no part.
    """
    spark, key = vectors.sparkSession, ["h1", "h2"]
    rows = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.xxhash64("embedding").alias("h1"),
        F.xxhash64(F.lit(1), "embedding").alias("h2"), queries.alias("asks"))
    # Spark drops what is beyond the first ids of a vector before it moves the rows.
    first = F.dense_rank().over(Window.partitionBy(*key).orderBy("vec_id"))
    distinct = write_fresh(rows.withColumn("nr", first).where(F.col("nr") <= k + 1).groupBy(*key).agg(
        F.first("embedding").alias("embedding"), F.array_sort(F.collect_set("vec_id")).alias("ids")), spark, "vectors")
    n, width = distinct.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    parts = max(1, min(partitions, n // LEAST_ROWS))
    share = int(1_000_000 * min(1, SAMPLE / max(n, 1)))
    sample = distinct.where(F.pmod("h1", F.lit(1_000_000)) < share).orderBy(*key).select("embedding").toArrow()["embedding"]
    router, probes = (None, 1) if parts == 1 else learned_router(_unit(_matrix(sample.combine_chunks(), width)), parts)
    model = spark.sparkContext.broadcast(router)  # some weights, whatever the input

    def routed(count: int):
        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places = np.zeros((batch.num_rows, 1), int)
                if model.value and batch.num_rows:
                    places = model.value.ranked(_unit(_matrix(batch["embedding"], width)))[:, :count]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places.tolist(), pa.list_(pa.int32()))],
                                                 [*batch.schema.names, "parts"])
        return route

    kind = f"h1 long, h2 long, embedding {distinct.schema['embedding'].dataType.simpleString()}"
    base = write_fresh(distinct.mapInArrow(routed(1), f"{kind}, ids array<long>, parts array<int>").select(
        *key, "embedding", "ids", F.col("parts")[0].alias("part")), spark, "vector-partitions")
    asking = rows.where("asks")
    chunks = base.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("chunks"))
    asked = asking.groupBy(*key).agg(F.first("embedding").alias("embedding")).mapInArrow(
        routed(probes), f"{kind}, parts array<int>").select(*key, "embedding", F.explode("parts").alias("part"))
    # One row for each partition is broadcast.
    base = base.join(F.broadcast(chunks), "part").withColumn("chunk", F.pmod("h2", F.col("chunks")).cast("int"))
    asked = asked.join(F.broadcast(chunks), "part").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, kept, matrix, ids = None, [], None, []
        for batch in batches:
            places = list(zip(batch["part"].to_pylist(), batch["chunk"].to_pylist(), batch["ids"].is_null().to_pylist()))
            at = 0
            for (part, chunk, asks), same in groupby(places):
                piece = batch.slice(at, size := len(list(same)))
                at += size
                if (part, chunk) != place:
                    place, kept, matrix, ids = (part, chunk), [], None, []
                if not asks:
                    kept.append(_matrix(piece["embedding"], width))
                    ids += piece["ids"].to_pylist()
                    continue
                if not ids:
                    continue
                matrix = np.concatenate(kept) if matrix is None else matrix
                for i in range(0, size, 64):
                    some = piece.slice(i, 64)
                    found = list(_nearest(_matrix(some["embedding"], width), matrix, ids, k + 1))
                    counts = [len(f) for f in found]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(some["h1"].to_numpy(), counts)), pa.array(np.repeat(some["h2"].to_numpy(), counts)),
                         pa.array([i for f in found for _, i in f], pa.int64()), pa.array([-s for f in found for s, _ in f])],
                        ["h1", "h2", "vec_id", "score"])

    columns = [*key, "embedding", "part", "chunk"]
    work = base.select(*columns, "ids").unionByName(asked.select(*columns), allowMissingColumns=True)
    found = work.repartition("part", "chunk").sortWithinPartitions("part", "chunk", F.col("ids").isNull()).mapInArrow(
        search, "h1 long, h2 long, vec_id long, score double")
    nearest = Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("nr", F.row_number().over(nearest)).where(F.col("nr") <= k + 1).groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("found"))
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    answers = asking.select(F.col("vec_id").alias("query_id"), *key).distinct().join(found, key).select(
        "query_id", F.posexplode(others).alias("nr", "hit"))
    return answers.select("query_id", (F.col("nr") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, see `neighbours`."""
    return neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
