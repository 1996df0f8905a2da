"""Connected components of similar items, found from groups of candidates.

Candidate groups are the items that share a key. A group of n items costs about n
comparisons, not n²: its items are compared with one pivot at a time, and only groups
that then still hold several components are compared further.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deluge.sources.sinks import write_fresh

#: Ids that may be sent to every executor (16 bytes each); larger sets are joined by a shuffle.
BROADCAST_IDS = 2_000_000

#: Bytes of text whose keys are compared at a time; the keys take about five times as much, and sorting them more.
BUCKET_BYTES = 3 << 20

BLOBS = "bucket int, keys array<long>, ids array<long>"


def bucket_count(texts: DataFrame, text: str = "text") -> int:
    """Buckets for the keys of a table of texts."""
    return (texts.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0) // BUCKET_BYTES + 8


def blobs(keys: np.ndarray, ids: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Keys and their items by bucket; a row for each bucket is far smaller than one for each key."""
    bucket = (keys >> np.uint64(40)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    offsets = pa.array(np.append(starts, len(keys)), pa.int32())
    yield pa.RecordBatch.from_arrays(
        [pa.array(found.astype(np.int32)), pa.ListArray.from_arrays(offsets, pa.array(keys[order].view(np.int64))),
         pa.ListArray.from_arrays(offsets, pa.array(ids[order]))], names=["bucket", "keys", "ids"])


def shared_keys(rows: DataFrame) -> DataFrame:
    """The (key, id) pairs of all keys that at least two items have."""
    def repeated(table: pa.Table) -> pa.Table:
        keys, ids = (np.concatenate([c.flatten().to_numpy() for c in table[name].chunks])
                     for name in ("keys", "ids"))
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]))
        keys, ids = keys[new], ids[new]
        same = keys[1:] == keys[:-1]
        kept = np.append(same, False) | np.append(False, same)
        return pa.table({"key": keys[kept], "id": ids[kept]})

    return rows.groupBy("bucket").applyInArrow(repeated, "key long, id long")


def having(rows: DataFrame, ids: DataFrame, how: str = "left_semi", on: str = "id") -> DataFrame:
    """The rows whose id is (or with left_anti: is not) among `ids`, without moving the rows if those are few."""
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, on, how)


def components(edges: DataFrame) -> DataFrame:
    """The smallest item that each item of the edges (a, b) is connected with: id, component.

    Union-find by alternating stars: in turn, each item hands its larger and its smaller
    neighbours to the smallest one, until every item points to its component's smallest.
    """
    spark, before = edges.sparkSession, None
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = write_fresh(edges, spark, "edges")
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("v"))
        small = (large.join(least.withColumnRenamed("v", "m"), "u").where("v != m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = write_fresh(small.union(least).distinct(), spark, "edges")
        now = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = now


def linked(spark: SparkSession, groups: DataFrame, verify: Callable[[DataFrame], DataFrame],
           narrow: Callable[[DataFrame], DataFrame] | None = None, pivots: int = 3) -> DataFrame:
    """Components of the items in candidate groups (key, id): id, component, for items with a link.

    `verify` gets pairs (a, b) and returns those that are similar. Every pair within a
    group is compared, unless other links already connect it. `narrow` serves groups whose
    items mostly are not similar: it gets the items (id, component) that the pivots left
    apart, and returns all pairs of different components that can still be similar. It is
    called after `pivots` pivots, at most three.
    """
    edges, found = None, None
    for pivot in (*(F.min("id"), F.max("id"), F.min_by("id", F.xxhash64("id")))[:pivots], None):
        if found is None:
            groups = groups.withColumn("component", F.col("id"))
        else:
            groups = groups.drop("component").join(found, "id", "left").select(
                "key", "id", F.coalesce("component", "id").alias("component"))
            spread = groups.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y"))
            groups = write_fresh(groups.join(spread.where("x != y").select("key"), "key"), spark, "groups")
            if groups.isEmpty():
                break
        if pivot is None and narrow is not None:
            new = write_fresh(verify(narrow(groups.select("id", "component").distinct())), spark, "links")
            return found if new.isEmpty() else components(edges.union(new))
        one = groups if pivot is None else groups.groupBy("key").agg(pivot.alias("id")).join(groups, ["key", "id"])
        other = one.select("key", F.col("id").alias("a"), F.col("component").alias("other"))
        apart = F.col("component") > F.col("other") if pivot is None else F.col("component") != F.col("other")
        pairs = groups.join(other, "key").where(apart).select(
            F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()
        new = write_fresh(verify(pairs), spark, "links")
        # A pivot has met its whole group and need not be compared there again.
        groups = groups.join(one.select("key", "id"), ["key", "id"], "left_anti")
        if found is None or not new.isEmpty():
            edges = new if edges is None else edges.union(new)
            found = components(edges)
    return found


def pairs_by_rare_grams(items: DataFrame, grams: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """The pairs (a, b) of different components among items (id, component) that can be similar.

    `grams` has the elements of the items' sets, with the sets' sizes: id, n, gram.
    Edited copies of one text share many segments even when too much was edited for a link.
    With each set in order of rarity, the first gram that two similar sets share comes early
    in both: enough grams for their overlap must follow it. The edits are rare, so such
    copies begin with grams of their own and don't meet.
    """
    spark, (p, q) = items.sparkSession, similarity
    grams = write_fresh(grams, spark, "grams")
    counts = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    # Grams of one set alone come first; only their number matters.
    last = Window.partitionBy("id").orderBy(F.desc("sets"), F.desc("gram"))
    early = (grams.join(counts, "gram").withColumn("rest", F.row_number().over(last))
             .where(F.col("rest") * q >= F.col("n") * p).join(items, "id").select("gram", "id", "component", "n", "rest"))
    early = write_fresh(early, spark, "rare-grams")
    # Most sets with a gram may be linked already; these are not paired with one another.
    main = early.groupBy("gram", "component").count().groupBy("gram").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"))
    x = early.join(main, "gram").where("component != main").select(
        "gram", *(F.col(c).alias(f"{c}_x") for c in ("id", "component", "n", "rest")))
    overlap = (F.col("n") + F.col("n_x")) * p
    near = (F.col("component") != F.col("component_x")) & (F.least("rest", "rest_x") * (p + q) >= overlap)
    return early.join(x, "gram").where(near).select(
        F.least("id", "id_x").alias("a"), F.greatest("id", "id_x").alias("b")).distinct()
