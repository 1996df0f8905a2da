"""Exact similarity join of documents on their sets of word 5-grams.

Two documents link when the Jaccard similarity of their sets is at least 0.8. The
universe of hashed 5-grams is cut into segments, more of them for larger sets. Sets
that differ in few elements must agree in some segment wholly, or but for one element,
so documents that share no such piece are never compared. Candidates are verified on
their whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deluge.llm.decontamination import document_key
from deluge.llm.encoding import slices
from deluge.llm.linking import BLOBS, blobs, bucket_count, having, linked, pairs_by_rare_grams, shared_keys
from deluge.session import bound_batches
from deluge.sources.sinks import write_fresh

N = 5
#: The similarity as a fraction, so that it is compared without rounding.
SIMILARITY = (4, 5)

U = np.uint64
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += U(32)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, and where each text's words end. A-Z count as a-z."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.append(~_SPACE[data], False)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[:-1][inside[offsets[:-1]]]
    first[cuts] = True  # a text's first word doesn't go on from the text before
    starts = np.flatnonzero(first)
    stops = np.append(~inside[1:] & inside[:-1], False)
    stops[cuts[cuts > 0] - 1] |= inside[cuts[cuts > 0] - 1]
    lengths = np.flatnonzero(stops) + 1 - starts
    hashes = lengths.astype(np.uint64)
    live, at = np.flatnonzero(lengths <= 64), 0
    while len(live):
        hashes[live] = hashes[live] * U(0x9E3779B97F4A7C15) + _LOWER[data[starts[live] + at]] + U(1)
        at += 1
        live = live[lengths[live] > at]
    for k in np.flatnonzero(lengths > 64):  # long words byte by byte would take as many steps
        hashes[k] = xxhash.xxh64_intdigest(data[starts[k]:starts[k] + lengths[k]].tobytes().lower())
    return mix(hashes), np.searchsorted(starts, offsets[1:])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's set of hashed 5-grams, in order; a shorter text is one gram, one without words none."""
    words, ends = word_hashes(texts)
    grams = np.zeros(max(len(words) - N + 1, 0), np.uint64)
    for k in range(N):
        grams = grams * U(0xD6E8FEB86659FD93) + words[k:k + len(grams)]
    grams = mix(grams)
    start = 0
    for end in ends.tolist():
        if end - start >= N:
            yield np.unique(grams[start:end - N + 1])
        elif end > start:
            yield mix(np.array([hash(tuple(words[start:end].tolist())) & (1 << 64) - 1], np.uint64))
        else:
            yield grams[:0]
        start = end


@cache
def bands() -> list[int]:
    """Smallest set size of each size band. A set links only with sets of its own band and the next ones beside it."""
    out = [1]
    while out[-1] < 1 << 40:
        out.append(-(-out[-1] * SIMILARITY[1] // SIMILARITY[0]))
    return out


@cache
def allocation(band: int, docs: int) -> tuple[int, int, int]:
    """How the universe is cut for a size band: (wide segments, plain segments, spare ones).

    Two similar sets differ in at most `most` elements. A plain segment finds the pair if
    it has no difference, a wide one also with one difference, as it is stored with each
    element left out as well. Twice the wide ones and the plain ones, less the spare ones,
    come to most + 1. Of the possible mixes the cheapest is taken: the keys stored for a
    document, and the documents it would meet by chance through empty segments.
    """
    p, q = SIMILARITY
    size = bands()[band + 1] - 1
    most = 2 * size * (q - p) // (q + p)
    spare = (most + 1) // 8

    def cost(wide: int) -> float:
        plain = max(most + 1 + spare - 2 * wide, 0)
        mean = size / (wide + plain)
        empty = math.exp(-mean)
        chance = wide * (1 + mean) * empty + max(0.0, 2 * plain * empty - spare)
        return wide * (1 + mean) + plain + docs / 20 * chance

    wide = min(range((most + 1 + spare) // 2 + 2 if most < 64 else 1), key=cost)
    plain = max(most + 1 + spare - 2 * wide, 0)
    return wide, plain, min(spare, plain)


def segment_keys(grams: np.ndarray, band: int, docs: int) -> np.ndarray:
    """The keys under which a set is stored for comparison with sets of a size band."""
    wide, plain, spare = allocation(band, docs)
    count = wide + plain
    place = (grams >> U(32)) * U(count) >> U(32)  # ascending, as the grams are
    edges = np.searchsorted(place, np.arange(count + 1, dtype=np.uint64))
    values = mix(grams + U(band))
    sums = np.append(U(0), np.cumsum(values, dtype=np.uint64))
    seeds = mix(np.arange(count, dtype=np.uint64) + U(band << 32))
    totals = sums[edges[1:]] - sums[edges[:-1]] + seeds
    sizes = np.diff(edges)
    # The smallest plain segments say least; equal segments come at the same place in this order.
    order = np.lexsort((totals[wide:], sizes[wide:]))[spare:] + wide
    inner = slice(0, edges[wide])
    less_one = totals[place[inner].astype(np.int64)] - values[inner]
    return mix(np.concatenate([totals[:wide], less_one, totals[order]]))


def candidate_groups(docs: DataFrame, total: int) -> DataFrame:
    """Documents (id, text) that share a stored segment: key, id."""
    buckets = bucket_count(docs)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            found, owners = [], []
            for doc, grams in zip(part["id"].to_pylist(), shingle_sets(part["text"])):
                if len(grams):
                    band = int(np.searchsorted(bands(), len(grams), side="right")) - 1
                    for b in (band, band + 1):
                        found.append(segment_keys(grams, b, total))
                        owners.append(np.full(len(found[-1]), doc))
            if found:
                yield from blobs(np.concatenate(found), np.concatenate(owners), buckets)

    return shared_keys(docs.mapInArrow(keys, BLOBS))


def sketch(grams: np.ndarray) -> bytes:
    """A bit for each of about as many bins as there are grams: whether the bin holds an odd number of them.

    Two sets differ in at least as many grams as their sketches do in bits.
    """
    bins = max(64, 1 << (len(grams) - 1).bit_length())
    counts = np.bincount((grams & U(bins - 1)).astype(np.int64), minlength=bins)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """The bits in which two sketches differ. Bins of the larger one are put together until there are as many."""
    bits = 8 * min(len(x), len(y))
    both = int.from_bytes(x, "little") ^ int.from_bytes(y, "little")
    while both >> bits:
        both = (both & (1 << bits) - 1) ^ (both >> bits)
    return both.bit_count()


def sketches_of(docs: DataFrame) -> DataFrame:
    """The size and the sketch of each document's set: id, n, sketch."""
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            sizes, found = zip(*((len(g), sketch(g)) for g in shingle_sets(part["text"])))
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(sizes, pa.int64()), pa.array(found, pa.binary())],
                                             names=["id", "n", "sketch"])

    return docs.mapInArrow(sketches, "id long, n long, sketch binary")


def gram_sets(docs: DataFrame) -> DataFrame:
    """Each document's set as binary: id, grams."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            found = pa.array([g.tobytes() for g in shingle_sets(part["text"])], pa.binary())
            yield pa.RecordBatch.from_arrays([part["id"], found], names=["id", "grams"])

    return docs.mapInArrow(sets, "id long, grams binary")


def close(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sizes and sketches allow for similar sets: all similar ones and few others."""
    p, q = SIMILARITY

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("n", "x", "y")))
            keep = [least_difference(x, y) * (p + q) <= n * (q - p) for n, x, y in rows]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    x = sketches.select(F.col("id").alias("a"), F.col("n").alias("nx"), F.col("sketch").alias("x"))
    y = sketches.select(F.col("id").alias("b"), F.col("n").alias("ny"), F.col("sketch").alias("y"))
    near = F.least("nx", "ny") * q >= F.greatest("nx", "ny") * p
    return pairs.join(x, "a").join(y, "b").where(near).select("a", "b", (F.col("nx") + F.col("ny")).alias("n"), "x", "y").mapInArrow(
        compare, "a long, b long")


def similar(pairs: DataFrame, sketches: DataFrame, texts: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough. `texts` returns the documents of some ids.

    Only sets of pairs with close sketches are made and moved; they are many times larger than the sketches.
    """
    spark, (p, q) = pairs.sparkSession, SIMILARITY

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(q * both >= p * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = write_fresh(close(pairs, sketches), spark, "document-pairs")
    if pairs.isEmpty():
        return pairs
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = write_fresh(gram_sets(texts(ids)), spark, "sets")
    x, y = (sets.select(F.col("id").alias(side), F.col("grams").alias(name)) for side, name in (("a", "x"), ("b", "y")))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def single_grams(docs: DataFrame) -> DataFrame:
    """The grams of documents, a row for each: id, n (size of the set), gram."""
    def singly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            for doc, grams in zip(part["id"].to_pylist(), shingle_sets(part["text"])):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(grams), doc)), pa.array(np.full(len(grams), len(grams))),
                     pa.array(grams.view(np.int64))], names=["id", "n", "gram"])

    return docs.mapInArrow(singly, "id long, n long, gram long")


def row_key(docs: DataFrame) -> Column:
    """What tells the documents apart: doc_id, or `document_key` where rows share a doc_id or have none.

    Copies often have the text they were made from before them, so that comparing a group with
    its first document links most of it.
    """
    rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    return F.col("doc_id").cast("long") if rows == ids else document_key()


def near_duplicates(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """Documents linked with others: key (see `row_key`), doc_id, component and stays.

    component is the smallest doc_id that links lead to; stays tells the one document of each
    component to keep, that with the smallest doc_id. Identical texts count once until the end.
    Null texts and those without words link with nothing.
    """
    spark, key = docs.sparkSession, row_key(docs) if key is None else key
    bound_batches(spark)
    rows = docs.where(F.col("text").rlike(r"\S")).select(key.alias("id"), "doc_id", F.sha2("text", 256).alias("digest"))
    rows = write_fresh(rows.distinct(), spark, "document-keys")
    docs = docs.select(key.alias("id"), "text")
    same = rows.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = write_fresh(rows.join(same, "digest").where("id != first").select("id", "first"), spark, "copies")
    single = having(docs, copies.select("id"), "left_anti")
    groups = write_fresh(candidate_groups(single, docs.count()), spark, "groups")
    sketches = write_fresh(sketches_of(having(docs, groups.select("id").distinct())), spark, "sketches")
    again = not sketches.groupBy("id").count().where("count > 1").isEmpty()  # rows that repeat both doc_id and text
    once = lambda rows: rows.dropDuplicates(["id"]) if again else rows
    sketches, texts = once(sketches), lambda ids: once(having(docs, ids))
    found = linked(spark, groups, lambda pairs: similar(pairs, sketches, texts),
                   lambda items: pairs_by_rare_grams(items, single_grams(texts(items.select("id"))), SIMILARITY))
    copied = copies.join(found.withColumnRenamed("id", "first"), "first", "left").select(
        "id", F.coalesce("component", "first").alias("component"))
    found = found.union(copied)
    found = found.union(found.select("component", "component").distinct())  # the document that the others point to
    members = write_fresh(found.join(rows.select("id", "doc_id"), "id"), spark, "members")
    first = members.groupBy("component").agg(F.min("doc_id").alias("least"), F.min(F.struct(
        F.col("doc_id").isNull(), "doc_id", "id")).alias("first"))
    return members.join(first, "component").select(
        F.col("id").alias("key"), "doc_id", F.col("least").alias("component"), (F.col("id") == F.col("first.id")).alias("stays"))


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of distinct 5-grams and its component of near duplicates.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links lead to.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    key = row_key(docs)
    found = near_duplicates(docs, key).select("key", "component")
    return set_sizes(docs.select(key.alias("key"), "doc_id", "text")).join(found, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def set_sizes(docs: DataFrame) -> DataFrame:
    """Each document's number of distinct 5-grams (docs: key, doc_id, text): key, doc_id, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            sizes = pa.array([len(g) for g in shingle_sets(part["text"])], pa.int64())
            yield pa.RecordBatch.from_arrays([part["key"], part["doc_id"], sizes], names=["key", "doc_id", "n"])

    return docs.mapInArrow(count, f"key long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each component; of rows that repeat both doc_id and text, one."""
    key = row_key(docs)
    drop = near_duplicates(docs, key).where("not stays").select("key")
    rest = docs.select(F.struct(*docs.columns).alias("doc"), key.alias("key"), F.col("text").rlike(r"\S").alias("words")).join(
        drop, "key", "left_anti")
    again = write_fresh(rest.where("words").groupBy("key").count().where("count > 1").select("key"), docs.sparkSession, "repeated-rows")
    if not again.isEmpty():
        rest = rest.join(again, "key", "left_anti").unionByName(rest.join(again, "key").dropDuplicates(["key"]))
    return rest.select("doc.*")
