"""Token ids in Parquet files that can be read by document and by column.

Documents lie in ascending doc_id order. Each row has its ids as a list column and
small columns beside it, so a reader can find documents or count tokens without
touching the ids. Row groups, pages and their indexes are sized by the writer, so
that a filter on doc_id reads a few pages only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deluge.llm.encoding import default_tokenizer, encoder, slices, with_crc32
from deluge.session import shared_dir

SCHEMA = "doc_id long, file_no int, start_in_file long, n_tokens long, tokens array<int>"

#: How the ids are stored: a dictionary per column chunk, or differences of neighbours.
ENCODINGS = {"dictionary": "true", "delta": "false"}


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """One row per document in doc_id order: its ids with `end_id` last, and its place.

    `file_no` is the number of the partition and thus of the file; `start_in_file`
    counts the ids before the document there. A null text has the end id only. Rows
    that share a doc_id all stay, ordered by text.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_no, before = TaskContext.get().partitionId(), 0
        for part in (p for batch in batches for p in slices(batch, "text")):
            ids, counts = encoder(tokenizer).encode(part["text"])
            ids = np.insert(ids, np.cumsum(counts), end_id)
            ends = np.cumsum(counts + 1)
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], pa.array(np.full(len(counts), file_no, np.int32)),
                pa.array(before + ends - counts - 1), pa.array(counts + 1),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids))],
                names=["doc_id", "file_no", "start_in_file", "n_tokens", "tokens"])
            before += int(ends[-1])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    return ordered.sortWithinPartitions("doc_id", "text").mapInArrow(encode, SCHEMA)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, ids_as: str = "dictionary",
                 row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10, page_rows: int = 1000) -> None:
    """Tokenize documents and write them to a new folder, see the module's description."""
    (tokenized(docs, tokenizer, end_id).write.mode("errorifexists")
     .option("compression", "zstd").option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary", ENCODINGS[ids_as]).option("parquet.block.size", row_group_bytes)
     .option("parquet.page.size", page_bytes).option("parquet.page.row.count.limit", page_rows)
     .parquet(path))


def placed(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Replace each row's place in its file by `start`, the ids of all documents before it.

    `sizes` are rows of the same files with n_tokens. What is broadcast is one pair of
    numbers per file.
    """
    per_file = sizes.groupBy("file_no").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    first = per_file.select("file_no", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first"))
    start = (F.col("first") + F.col("start_in_file")).alias("start")
    rest = [c for c in rows.columns if c not in ("doc_id", "file_no", "start_in_file")]
    return rows.join(F.broadcast(first), "file_no").select("doc_id", start, *rest)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder: doc_id, start, n_tokens, tokens.

    Columns that are not used are not read, and a filter on doc_id reaches the scan.
    """
    rows = spark.read.schema(SCHEMA).parquet(path)
    return placed(rows, rows)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to files and report what the files hold.

    Returns doc_id, start, n_tokens and ids_crc32 (CRC-32 of the stored ids).
    """
    path = shared_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path, default_tokenizer())
    rows = spark.read.schema(SCHEMA).parquet(path)
    return placed(with_crc32(rows, "tokens"), rows)
