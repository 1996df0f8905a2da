"""Finding passages of benchmark items in documents.

An item is searched for by its windows of consecutive words. A window can only occur
where its rarest pair of neighbouring words occurs, so documents are joined on that
one pair, with its place in the window, and the few places found are compared word by
word. Documents are scanned once and never shuffled; only the places of pairs that some
item has are stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deluge.sources.sinks import write_fresh

#: What lies between words: ASCII other than letters and digits. A-Z are lower-cased after splitting.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Windows that are sent to every executor at once, some 200 bytes each; more go in blocks.
BLOCK_WINDOWS = 100_000


def words(text: str = "text") -> Column:
    # Splitting is several times faster than extracting all matches.
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SEPARATORS), "")


def lowered(text: str) -> Column:
    """Text with A-Z in lower case and all else as it is."""
    return F.translate(text, CAPITALS, CAPITALS.lower())


def document_key() -> Column:
    """A 64-bit hash of doc_id and text: documents without a doc_id, or with the same one, stay apart."""
    return F.xxhash64("doc_id", "text")


def places(rows: DataFrame, array: str, size: int) -> DataFrame:
    """One row per run of `size` (1 or 2) words: the other columns of `rows`, place and run (a text)."""
    rest = [c for c in rows.columns if c != array]
    if size == 1:
        return rows.select(*rest, F.posexplode(array).alias("place", "run"))
    # The array itself must not stand beside the exploded words: it would be copied for each.
    pairs = F.arrays_zip(F.col(array).alias("a"), F.expr(f"slice({array}, 2, size({array}))").alias("b"))
    each = rows.select(*rest, F.posexplode(pairs).alias("place", "pair")).where("pair.b is not null")
    return each.select(*rest, "place", F.concat("pair.a", F.lit(" "), "pair.b").alias("run"))


def windows(items: DataFrame, size: int) -> DataFrame:
    """The distinct windows of all items: window (words), items (ids as strings), length.

    An item shorter than a window is one window; an item without words has none.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    cut = (items.withColumn("text", lowered("text")).select(F.col("item_id").cast("string").alias("item"), words().alias("words"))
           .where(F.size("words") > 0).select("item", "words", F.explode(starts).alias("at")))
    return (cut.select("item", F.slice("words", F.col("at"), size).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items"))
            .withColumn("length", F.size("window")))


def hits(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Each place where a window of an item occurs: key (of the document), start (in words), length, items."""
    spark = docs.sparkSession
    found = write_fresh(windows(items, size).withColumn("id", F.sha2(F.array_join("window", " "), 256)), spark, "windows")
    blocks = found.count() // BLOCK_WINDOWS + 1
    split = docs.select(document_key().alias("key"), words().alias("words"))
    parts = []
    for block in range(blocks):
        own = found.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        for least in (1, 2):  # a window of one word has no pair
            some = own.where(F.col("length") == 1 if least == 1 else F.col("length") > 1)
            if not some.isEmpty():
                parts.append(_occurrences(split, some, least))
    return reduce(DataFrame.union, parts) if parts else split.selectExpr(
        "key", "0 as start", "0 as length", "array('') as items").limit(0)


def _occurrences(docs: DataFrame, some: DataFrame, least: int) -> DataFrame:
    runs = places(some.select("id", "window"), "window", least).withColumnRenamed("place", "offset")
    # The built-in lower() is fast but changes other letters too, so it only preselects.
    known = F.broadcast(runs.select(F.lower("run").alias("low"), F.col("run").alias("same")).distinct())
    there = write_fresh(places(docs, "words", least).withColumn("low", F.lower("run")).join(known, "low")
                        .where(lowered("run") == F.col("same")).select("key", "place", F.col("same").alias("run")),
                        docs.sparkSession, "runs")
    # Of each window the rarest run; one that no document has rules the window out.
    rarest = (runs.join(there.groupBy("run").count(), "run", "left").groupBy("id")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "run", "offset")).alias("rarest"))
              .where("rarest.count > 0").select("id", "rarest.run", "rarest.offset"))
    starts = (there.join(F.broadcast(rarest), "run").where(F.col("place") >= F.col("offset"))
              .select("key", "id", (F.col("place") - F.col("offset")).alias("start")).distinct())
    expected = starts.join(F.broadcast(runs), "id").select(
        "key", "id", "start", (F.col("start") + F.col("offset")).alias("place"), "run")
    # A document that is there in several rows has each place several times.
    whole = expected.join(there, ["key", "place", "run"]).groupBy("key", "id", "start").agg(
        F.count_distinct("place").alias("count"))
    return whole.join(F.broadcast(some), "id").where(F.col("count") == F.col("length") - (least - 1)).select(
        "key", "start", "length", "items")


def contaminated_words(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """One row per document with a hit: key, n_hit (words inside any window found) and items."""
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    return (hits(docs, items, size).groupBy("key")
            .agg(F.collect_set(F.struct("start", "length")).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select("key", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), "items"))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words lie in passages of benchmark items.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted, comma-joined
    item ids) and contaminated. Null texts have no words.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = contaminated_words(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    sizes = docs.select("doc_id", document_key().alias("key"), F.size(words()).cast("long").alias("n_words"))
    return sizes.join(found, "key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
