"""Exact deduplication against a stored index of text digests.

The index is a Parquet table bucketed and sorted by digest. New data is compared with
it by a sort-merge anti-join that moves only the new digests, and unseen digests are
appended. Texts themselves are never shuffled.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deluge.session import shared_dir

#: The white space that two equal texts may differ in.
WHITE_SPACE = " \t\n\x0b\f\r"


def digest(text: str = "text") -> Column:
    """SHA-256 (hex) of a text without white space; null counts as empty."""
    plain = reduce(lambda c, space: F.replace(c, F.lit(space), F.lit("")), WHITE_SPACE,
                   F.coalesce(F.col(text), F.lit("")))
    return F.sha2(plain, 256)


def digests(docs: DataFrame) -> DataFrame:
    """Each document's doc_id, digest and length in code points."""
    return docs.select("doc_id", digest().alias("digest"),
                       F.coalesce(F.char_length("text"), F.lit(0)).alias("chars"))


class DigestIndex:
    """The digests seen so far, one row each: digest, doc_id of the text that stays, copies, batch.

    `path` is a folder on shared storage. An index made earlier is opened again with the
    same number of buckets. `copies` counts the rows of the batch that brought the digest.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.table} (digest STRING, doc_id BIGINT, copies BIGINT, batch STRING) "
                  f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
                  f"LOCATION '{path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, rows: DataFrame, batch: str) -> None:
        """Append the digests that the index lacks.

        Of equal texts the longest stays, then the one with the smallest doc_id. Texts
        that an earlier batch brought stay as they are, whatever comes later.
        """
        # ~doc_id reverses the order of ids without overflow.
        best = F.max(F.struct("chars", F.bitwise_not("doc_id").alias("rank")))
        heads = rows.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("copies"))
        new = heads.join(self.rows().select("digest").hint("merge"), "digest", "left_anti")
        (new.select("digest", F.bitwise_not("best.rank").alias("doc_id"), "copies", F.lit(batch).alias("batch"))
         .repartition(self.buckets, "digest").sortWithinPartitions("digest")
         .write.insertInto(self.table))
        self.spark.catalog.refreshTable(self.table)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the document that stays of those with the same text.

    Returns doc_id, keep_id, group_size, kept and text_sha256. The documents are one batch
    added to a new index. A group of any size costs one row per document in a join that
    Spark can split.
    """
    rows = digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
    index = DigestIndex(spark, shared_dir(spark, "digests"))
    index.add(rows, "documents")
    # Read by path, the index is no bucketed table, so a hot digest's rows can be split.
    seen = spark.read.schema(index.rows().schema).parquet(index.path).select("digest", F.col("doc_id").alias("keep_id"), "copies")
    return rows.join(seen, "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))
