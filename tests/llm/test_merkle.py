"""The tree of document digests against a plain version, on made-up documents."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from deluge.llm import merkle
from deluge.llm.merkle import Run, leaf, verified


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The top digest and each node's siblings, upwards, put together."""
    beside, groups = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, members in enumerate(groups):
            start = i // 8 * 8
            run = "".join(nodes[start:i] + nodes[i + 1:start + 8])
            for m in members:
                beside[m] += run
        groups = [sum(groups[i:i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], beside


def plain_leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def documents() -> list[tuple]:
    sizes = {None: 1, "": 9, "de": 70, "en": 600, "zu": 8, "ar": 65}
    rows = [(i * 10 + n, None if i % 3 else "web", lang, i, f"Made up {i} Äé")
            for n, (lang, size) in enumerate(sizes.items()) for i in range(size)]
    return rows + [(None, None, "en", None, None), (5, "x", "en", 0, ""), (5, "x", "en", 0, ""), (5, "x", "en", 1, "")]


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("height", [1, 3])
def test_every_proof_equals_the_plain_tree(spark, monkeypatch, height):
    monkeypatch.setattr(merkle, "BLOCK", 8 ** height)
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("place", F.lit(1))
    found = verified(docs, F.when(F.col("doc_id") % 2 == 0, leaf(text=F.lower("text")))).collect()
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, plain_leaf(row)))
    langs = sorted(trees, key=lambda k: (k is not None, (k or "").encode()))
    tops = {k: plain_tree([x[2] for x in sorted(trees[k])]) for k in langs}
    root, beside = plain_tree([tops[k][0] for k in langs])
    want = [(x[1] if x[0] else None, x[2], tops[k][0], root, digest(side + beside[n]))
            for n, k in enumerate(langs) for x, side in zip(sorted(trees[k]), tops[k][1])]
    assert sorted(map(str, want)) == sorted(str(tuple(r[:5])) for r in found)
    texts = {r[0]: r[4] for r in rows}
    for r in found:
        assert r.verified == (r.folded_root == root)
        assert r.verified == (r.doc_id is None or r.doc_id % 2 == 1 or texts[r.doc_id] == texts[r.doc_id].lower())


def test_one_document_and_none(spark):
    row = (1, "a", None, 3, "Abc")
    only = verified(spark.createDataFrame([row], SCHEMA)).first()
    assert only[1:] == (plain_leaf(row),) * 3 + (digest(), plain_leaf(row), True)
    assert verified(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_replaced_child_gives_the_digest_of_the_changed_run():
    children = [digest(str(i)) for i in range(8)]
    for slot in range(8):
        assert Run(children).replaced(slot, "x" * 64) == digest(*children[:slot], "x" * 64, *children[slot + 1:])
