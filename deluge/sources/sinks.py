"""Writing results: fresh table folders, snapshots, exports and the run log."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deluge.session import list_names, path_exists, shared_dir

# Characters that Spark escapes in the names of partition folders, beside the percent sign.
ESCAPED = "\"#'*/:=?\\\x7f{[]^"


def write_fresh(df: DataFrame, spark: SparkSession, purpose: str,
                out_dir: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` to a new folder (never the one being read) and read it back.

    Reading back cuts the lineage, so later stages restart from stored files
    rather than recomputing the whole plan after an executor loss.
    """
    target = out_dir or shared_dir(spark, purpose)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.schema(df.schema).parquet(target)  # an empty table may have no file


def write_bucketed(df: DataFrame, spark: SparkSession, purpose: str, keys: list[str],
                   buckets: int = 64, out_dir: str | None = None) -> DataFrame:
    """Write `df` to a new folder, bucketed by key, and read it back as a bucketed table.

    A later merge on these keys moves the new rows to the table's buckets, not the table.
    """
    target, name = out_dir or shared_dir(spark, purpose), f"{purpose.replace('-', '_')}_{uuid.uuid4().hex}"
    df.write.mode("errorifexists").option("path", target).bucketBy(buckets, *keys).saveAsTable(name)
    return spark.table(name)


def snapshot_batches(payloads: DataFrame, out_dir: str) -> DataFrame:
    """One JSON-lines snapshot per batch: every landed payload as written, nulls kept.

    Returns batch_id, record_count and path. Landed batches don't change, so those that have a
    snapshot in `out_dir` keep it, and only new ones are written.
    """
    spark = payloads.sparkSession
    known = [(n.removeprefix("batch_id="),) for n in list_names(spark, out_dir) if n.startswith("batch_id=")]
    known = spark.createDataFrame(known, "folder string")
    # Spark escapes some characters of a partition's folder; the same escape tells which are there.
    folder = F.regexp_replace("batch_id", "%", "%25")
    for char in ESCAPED:
        folder = F.replace(folder, F.lit(char), F.lit(f"%{ord(char):02X}"))
    payloads.select("batch_id", "payload").join(known, folder == F.col("folder"), "left_anti").write.mode("append").partitionBy(
        "batch_id").text(out_dir)
    return payloads.groupBy("batch_id").agg(F.count(F.lit(1)).alias("record_count")).select(
        "batch_id", "record_count", F.concat(F.lit(os.path.join(out_dir, "batch_id=")), folder).alias("path"))


def export_csv(df: DataFrame, out_dir: str) -> str:
    """A headered CSV export in the frame's order (one file; for small serving tables).

    Its folder under `out_dir` is named by the content, so the same rows always have the same
    path and are written once. Returns the folder.
    """
    lines = df.coalesce(1).select(F.to_csv(F.struct("*")).alias("line")).agg(F.sha2(F.array_join(F.collect_list("line"), "\n"), 256))
    target = os.path.join(out_dir, lines.first()[0][:16])
    if not path_exists(df.sparkSession, os.path.join(target, "_SUCCESS")):
        df.coalesce(1).write.mode("append").option("header", True).csv(target)
    return target


def append_log(rows: DataFrame, log_dir: str) -> bool:
    """Append log rows; a failure to log never fails the load (returns False instead).

    Rows of batches that the log has already are left out, so a repeated run adds nothing.
    """
    try:
        if path_exists(rows.sparkSession, log_dir):
            logged = rows.sparkSession.read.schema(rows.schema).parquet(log_dir).select("batch_id").where("batch_id is not null")
            rows = rows.join(logged, "batch_id", "left_anti").select(*rows.columns)
        rows.write.mode("append").parquet(log_dir)
        return True
    except Exception:  # the load must not fail because its log could not be written
        return False
