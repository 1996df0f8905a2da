"""A Merkle tree over a table of documents, so that any row can be checked against one digest.

Every document is a leaf. The leaves of a language, in the order of their ids, are hashed in
runs of eight, the results again, and so on up to one digest per language; the languages'
digests are hashed likewise up to the root. To check a row, its new digest is folded into the
root with the digests that stand beside its path.

Trees are built in blocks of whole subtrees, each of a few hundred nodes that one task holds. While a run
is hashed, the hash state before each child is kept. Putting another digest in a child's place
resumes that state and hashes only what stands to its right.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deluge.sources.sinks import write_fresh

WIDTH = 8
#: Levels that a block spans, and so the nodes that a task holds at once: 512.
HEIGHT = 3
BLOCK = WIDTH ** HEIGHT
#: The columns of a document that its leaf covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(**changed: Column) -> Column:
    """A document's digest: SHA-256 of its fields, each as its length in bytes, a colon and the value, or `-` for null."""
    values = (changed.get(c, F.col(c)).cast("string") for c in FIELDS)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values)), 256)


class Run:
    """Up to eight neighbours under one parent, with the hash state before each."""

    def __init__(self, children: list[str]):
        self.children, self.before = children, []
        state = hashlib.sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def replaced(self, slot: int, digest: str) -> str:
        """The parent's digest with another child in one slot."""
        state = self.before[slot].copy()
        state.update((digest + "".join(self.children[slot + 1:])).encode())
        return state.hexdigest()


class Block:
    """The runs over consecutive nodes, level by level, as far up as `total` nodes need to become one."""

    def __init__(self, nodes: list[str], total: int):
        self.levels, left = [], total
        while left > 1:
            runs = [Run(nodes[i:i + WIDTH]) for i in range(0, len(nodes), WIDTH)]
            self.levels.append(runs)
            nodes, left = [run.digest for run in runs], -(-left // WIDTH)
        self.digest = nodes[0]

    def path(self, place: int) -> Iterator[tuple[Run, int]]:
        """The runs above a node and its slot in each, upwards."""
        for runs in self.levels:
            place, slot = divmod(place, WIDTH)
            yield runs[place], slot


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Nodes with their place in their tree, from 0, and the tree's number of nodes in `total`.

    Rows are sorted over all partitions. What is summed up is one row per partition and tree.
    """
    part = F.shiftright("row", 33)  # row: the partition's number in the upper bits, the row's in the others
    rows = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = write_fresh(rows.withColumn("row", F.monotonically_increasing_id()), nodes.sparkSession, "merkle-order")
    parts = rows.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return rows.withColumn("part", part).join(parts, ["tree", "part"]).withColumn(
        "place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _by_block(rows: DataFrame, order: list[str], change, schema: str) -> DataFrame:
    """Pass the rows of each block, in order, through a generator that takes them as a list."""
    fields = [field.split() for field in schema.split(", ")]
    types = {"string": pa.string(), "long": pa.int64(), "array<string>": pa.list_(pa.string())}

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out = (new for _, block in groupby(rows, key=itemgetter(0, 1)) for new in change(list(block)))
        while some := list(islice(out, BLOCK)):
            yield pa.RecordBatch.from_arrays([pa.array(c, types[kind]) for c, (_, kind) in zip(zip(*some), fields)],
                                             [name for name, _ in fields])

    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", *order).mapInArrow(apply, schema)


def _in_blocks(nodes: DataFrame, *extra: str) -> DataFrame:
    """Nodes with their block's number and, in `total`, the number of nodes that its levels are made for."""
    return nodes.select("tree", F.floor(F.col("place") / BLOCK).cast("long").alias("block"), "place", "digest",
                        F.least("total", F.lit(BLOCK)).alias("total"), *extra)


def _parents(nodes: DataFrame) -> DataFrame:
    """The nodes that stand for the blocks of a layer."""
    def parent(block: list[tuple]) -> Iterator[tuple]:
        tree, number, _, _, total, of_tree = block[0]
        yield tree, number, Block([row[3] for row in block], total).digest, of_tree

    above = F.ceil(F.col("total") / BLOCK).cast("long").alias("above")
    return _by_block(_in_blocks(nodes.withColumn("above", above), "above"), ["place"], parent,
                     "tree string, place long, digest string, total long")


def _roots(subroots: DataFrame) -> DataFrame:
    """Each language's digest with the sides of its path to the root; one task takes a row for every language."""
    def sides(rows: list[tuple]) -> Iterator[tuple]:
        block = Block([row[3] for row in rows], len(rows))
        for i, row in enumerate(rows):
            yield row[2], 0, _sides(block, i), row[3], block.digest

    rows = subroots.select(F.lit("").alias("tree"), F.lit(0).alias("block"), F.col("tree").alias("lang"), "digest")
    return _by_block(rows, ["lang"], sides, HEADS)


#: Nodes with the digests beside their path, and those of their language and of the whole table.
HEADS = "tree string, place long, sides array<string>, subroot string, root string"


def _sides(block: Block, place: int) -> list[str]:
    """The digests to the left and to the right of a node's path within its block, level by level."""
    return [part for run, slot in block.path(place)
            for part in ("".join(run.children[:slot]), "".join(run.children[slot + 1:]))]


def _below(heads: DataFrame, nodes: DataFrame, change, schema: str) -> DataFrame:
    """Pass each block of `nodes` on together with the node above it, which comes first."""
    extra = [c for c in nodes.columns if c not in ("tree", "place", "total", "digest")]
    heads = heads.withColumn("block", F.col("place")).drop("place")
    rows = heads.unionByName(_in_blocks(nodes, *extra), allowMissingColumns=True)
    return _by_block(rows.select("tree", "block", "place", "digest", "total", "sides", "subroot", "root", *extra),
                     ["place"], change, schema)


def _node_sides(rows: list[tuple]) -> Iterator[tuple]:
    (tree, _, _, _, _, *above), *nodes = rows
    block = Block([row[3] for row in nodes], nodes[0][4])
    for i, row in enumerate(nodes):
        yield tree, row[2], _sides(block, i) + above[0], *above[1:3]


def _folded(rows: list[tuple]) -> Iterator[tuple]:
    (_, _, _, _, _, sides, subroot, root, *_), *leaves = rows
    block = Block([row[3] for row in leaves], leaves[0][4])
    above = [(hashlib.sha256(left.encode()), right) for left, right in zip(sides[::2], sides[1::2])]
    for i, row in enumerate(leaves):
        leaf_digest, doc_id, received = row[3], *row[-2:]
        digest = received or leaf_digest
        for run, slot in block.path(i):
            digest = run.replaced(slot, digest)
        for before, right in above:
            state = before.copy()
            state.update((digest + right).encode())
            digest = state.hexdigest()
        yield doc_id, leaf_digest, subroot, root, "".join(_sides(block, i) + sides), digest


def proofs(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Every document's path to the root of the table's tree.

    `received` is the digest (see `leaf`) of the row as it arrived somewhere else, null where it
    is the same. Returns doc_id, leaf, subroot (of its language), root, siblings (the digests
    beside its path, upwards and from left to right) and folded_root, which equals root only if
    the received row is the document. A null language is one of its own and the first. Documents
    that share an id stand in the order of their leaves; repeated rows are leaves of their own.
    """
    spark = docs.sparkSession
    leaves = write_fresh(docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),  # null before all others
        F.col("doc_id").cast("long").alias("doc_id"), leaf().alias("digest"),
        (F.lit(None) if received is None else received).cast("string").alias("received"),
        F.monotonically_increasing_id().alias("nr")), spark, "merkle-leaves")
    layers = [_placed(leaves, ["doc_id", "digest", "nr"]).select("tree", "place", "total", "digest", "doc_id", "received")]
    while len(layers) == 1 or layers[-1].where("total > 1").limit(1).count():
        layers.append(write_fresh(_parents(layers[-1]), spark, "merkle-layer"))
    heads = _roots(layers[-1])
    for nodes in reversed(layers[1:-1]):
        heads = _below(heads, nodes, _node_sides, HEADS)
    return _below(heads, layers[0], _folded, "doc_id long, leaf string, subroot string, root string, "
                                             "siblings string, folded_root string")


def verified(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Whether each received row is the document that the root vouches for (see `proofs`).

    Returns doc_id, leaf, subroot, root, proof_sha256 (of the siblings), folded_root and verified.
    """
    return proofs(docs, received).select(
        "doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
