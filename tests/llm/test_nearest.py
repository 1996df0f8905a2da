"""Nearest neighbours against all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from deluge.llm.nearest import balanced_partitions, neighbours

SCHEMA = "vec_id long, embedding array<float>, part string"


def all_pairs(rows: list[tuple], k: int) -> dict[int, list[tuple[int, float]]]:
    """The k nearest of each fiftieth row, by comparing it with every other."""
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = {}
    for q in np.flatnonzero(ids % 50 == 0):
        scores = x @ x[q]
        order = [i for i in np.lexsort((ids, -np.round(scores, 12))) if ids[i] != ids[q]]
        found[int(ids[q])] = [(int(ids[i]), float(scores[i])) for i in order[:k]]
    return found


def asked(spark, rows: list[tuple], k: int = 5) -> dict[int, list[tuple[int, float]]]:
    frame = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    found: dict = {}
    for r in neighbours(frame, F.col("vec_id") % 50 == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


@pytest.mark.parametrize("centres", [1, 20])
def test_most_neighbours_are_found(spark, centres):
    rng = np.random.default_rng(centres)
    x = rng.normal(size=(centres, 24))[rng.integers(0, centres, 4000)] * 2 + rng.normal(size=(4000, 24))
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    found, want = asked(spark, rows), all_pairs(rows, 5)
    assert found.keys() == want.keys()
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 5 * len(want)
    exact = {(q, i): s for q in want for i, s in want[q]}
    assert all(abs(exact[q, i] - s) < 1e-9 for q in found for i, s in found[q] if (q, i) in exact)


def test_equal_vectors_go_by_id(spark):
    rng = np.random.default_rng(2)
    hot = rng.normal(size=8).tolist()
    rows = [(i, hot if i % 3 else rng.normal(size=8).tolist()) for i in range(3000)]
    found = asked(spark, rows)
    assert [i for i, _ in found[50]] == [1, 2, 4, 5, 7] and [i for i, _ in found[100]] == [1, 2, 4, 5, 7]
    assert len(found) == 60 and all(len(hits) == 5 for hits in found.values())


def test_small_tables_are_searched_whole(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, [1.0, 0.0]), (1, [0.0, 2.0]), (2, [3.0, 0.0]), (50, [1.0, 1.0]), (7, [-1.0, 0.0])]
    bad = [(100, None), (3, []), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [1.0, inf]), (8, [None, 1.0]), (None, [1.0, 1.0])]
    found, want = asked(spark, good + bad + good[:2]), all_pairs(good, 5)
    assert {q: [i for i, _ in hits] for q, hits in found.items()} == {q: [i for i, _ in hits] for q, hits in want.items()}
    assert asked(spark, bad) == asked(spark, []) == {}


def test_partitions_are_balanced():
    x = np.random.default_rng(0).normal(size=(1000, 8)).astype(np.float32)
    x[:400] = x[0]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = np.argsort(-(x @ x.T), axis=1)[:, :10]
    assert np.bincount(balanced_partitions(x, near, 8), minlength=8).max() <= 132
