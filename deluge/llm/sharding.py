"""Spreading records over shards of nearly equal size through fixed virtual slots.

A record's slot follows from its id alone. Slots, of which there are thousands, are
given to shards by their bytes. The assignment is a small versioned table; rebalancing
edits it, and only records of the slots that moved change their shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deluge.session import shared_dir
from deluge.sources.sinks import write_fresh

SLOTS = 4096

#: Rows that are numbered together in one task at most, on average.
CELL_ROWS = 50_000


def assign(slot_bytes: dict[int, int], shards: int, current: dict[int, int] | None = None,
           tolerance: float = 0.001) -> dict[int, int]:
    """The shard of each slot, changing the current assignment as little as balance needs.

    Slots without a shard go, largest first, to the shard with the fewest bytes. Then
    slots move from the fullest to the emptiest shard while that narrows the gap and the
    gap is over `tolerance` of the mean.
    """
    owner = {s: k for s, k in (current or {}).items() if s in slot_bytes and k < shards}
    load = [0] * shards
    for slot, shard in owner.items():
        load[shard] += slot_bytes[slot]
    heap = [(size, shard) for shard, size in enumerate(load)]
    heapq.heapify(heap)
    for slot in sorted(slot_bytes.keys() - owner.keys(), key=lambda s: (-slot_bytes[s], s)):
        size, shard = heap[0]
        owner[slot] = shard
        load[shard] = size + slot_bytes[slot]
        heapq.heapreplace(heap, (load[shard], shard))
    for _ in slot_bytes:
        low, high = load.index(min(load)), load.index(max(load))
        gap = load[high] - load[low]
        movable = [s for s, k in owner.items() if k == high and 0 < slot_bytes[s] < gap]
        if gap <= tolerance * sum(load) / shards or not movable:
            break
        slot = min(movable, key=lambda s: (abs(gap / 2 - slot_bytes[s]), s))
        owner[slot] = low
        load[high] -= slot_bytes[slot]
        load[low] += slot_bytes[slot]
    return owner


class SlotMap:
    """The stored versions of a slot-to-shard table: version, slot, shard, bytes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.version = spark, path, 0

    def rows(self) -> DataFrame:
        """The newest version's slots and shards; never more than there are slots."""
        return self.spark.read.parquet(f"{self.path}/version={self.version}")

    def rebalance(self, sizes: DataFrame, shards: int) -> None:
        """Store a new version for the slots' present bytes (rows of slot and bytes)."""
        slot_bytes = {r["slot"]: r["bytes"] for r in sizes.collect()}  # one row per slot
        current = {r["slot"]: r["shard"] for r in self.rows().collect()} if self.version else None
        owner = assign(slot_bytes, shards, current)
        rows = [(slot, shard, slot_bytes[slot]) for slot, shard in sorted(owner.items())]
        (self.spark.createDataFrame(rows, "slot int, shard int, bytes long").coalesce(1)
         .write.parquet(f"{self.path}/version={self.version + 1}"))
        self.version += 1


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Each document's doc_id, size (bytes of the text, plus 8 for the id), CRC-32 and slot."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("slot"))


def numbered(rows: DataFrame, slot_rows: int) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as `position`.

    Rows are numbered within cells, which are slots or, where those average over CELL_ROWS
    rows, parts of them. A cell starts where the cells before it end.
    """
    parts = slot_rows // CELL_ROWS + 1
    rows = rows.withColumn("cell", F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit(1)), F.lit(parts)))
    key = ["shard", "slot", "cell"]
    before = Window.partitionBy("shard").orderBy("slot", "cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).select(
        *key, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    order = Window.partitionBy(*key).orderBy("doc_id", "text_crc32", "size")
    return rows.withColumn("nth", F.row_number().over(order)).join(starts, key).withColumn(
        "position", F.col("first") + F.col("nth") - 1).drop("first", "nth", "cell")


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Put all documents into shards of nearly equal bytes.

    Returns doc_id, size, text_crc32, law (`bytes`), shard, slot (the record's place in
    its shard, from 0), grown_shard (null, as bytes decide) and virtual_slot.
    """
    rows = write_fresh(with_slots(spark.read.parquet(f"{data_dir}/documents.parquet")), spark, "slots")
    slot_map = SlotMap(spark, shared_dir(spark, "slot-map"))
    slot_map.rebalance(rows.groupBy("slot").agg(F.sum("size").alias("bytes")), shards)
    sharded = rows.join(F.broadcast(slot_map.rows().select("slot", "shard")), "slot")
    return numbered(sharded, rows.count() // SLOTS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"))
