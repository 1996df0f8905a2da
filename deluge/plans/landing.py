"""Jobs over the landed catalogue files under `data_dir`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deluge.operators import landing as L
from deluge.session import shared_dir
from deluge.sources import files as FS
from deluge.sources import sinks
from deluge.sources.raw_table import RawTable, new_batch_id
from deluge.sources.shapefiles import shapefile_attribute_scan as scan_shapefiles
from deluge.sources.tables import EVENT_PAYLOADS, LANDED_FILES, load
from deluge.sources.workbooks import workbook_scan as scan_workbooks


def _files(spark: SparkSession, data_dir: str, suffix: str) -> DataFrame:
    files = load(spark, data_dir, LANDED_FILES).where(F.col("file_path").endswith(suffix))
    return files.select("file_id", "source", "file_path", "content")


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the landed workbooks as raw payloads."""
    return scan_workbooks(_files(spark, data_dir, ".xlsx")).select("file_id", "row_no", "source", "file_path", "payload")


def shapefile_attribute_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute rows of the landed shapefiles as raw payloads."""
    return scan_shapefiles(_files(spark, data_dir, ".zip")).select(
        "file_id", "row_no", "source", "file_path", "payload", "failure")


def flatten_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive records of the landed shapefiles with the names that the archive conformer reads."""
    return L.flatten_archive(load(spark, data_dir, LANDED_FILES))


def sanitize_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the landed JSON pages as strict JSON."""
    return FS.sanitize_nested(load(spark, data_dir, LANDED_FILES))


def load_files(files: DataFrame, table: RawTable, log_dir: str, modes: dict[str, str] | None = None) -> DataFrame:
    """Load catalogue files into the raw table, one batch for each source with a file that can be read.

    Other sources keep what they have. The run log in `log_dir` gets a row for each batch, and one
    with the reason for each file that can't be read. Returns the whole table.
    """
    spark, started = files.sparkSession, F.current_timestamp()
    rows = sinks.write_fresh(L.landed_records(files), spark, "landed-records")
    failed = rows.where("failure is not null").select("file_path", "failure").distinct()
    readable = files.select("source", "file_path").join(failed, "file_path", "left_anti").select("source").distinct()
    batches = {r.source: new_batch_id(r.source) for r in readable.collect()}  # a name for each catalogue
    if batches:
        loaded = table.load(rows.where("failure is null"), batches, modes)
        done = loaded.select("batch_id", "source", F.lit(None).cast("string").alias("file_path"), F.col("rows").alias("rows_ingested"),
                             F.lit("success").alias("status"), F.lit(None).cast("string").alias("message"))
    bad = rows.where("failure is not null").select(
        F.lit(None).cast("string").alias("batch_id"), "source", "file_path", F.lit(0).cast("long").alias("rows_ingested"),
        F.lit("failed").alias("status"), F.col("failure").alias("message"))
    log = (bad.unionByName(done) if batches else bad).withColumn("started_at", started).withColumn("finished_at", F.current_timestamp())
    sinks.append_log(log.coalesce(1), log_dir)
    return table.rows()


def raw_load(spark: SparkSession, data_dir: str, out_dir: str | None = None, modes: dict[str, str] | None = None) -> DataFrame:
    """The raw payload table after loading all downloaded catalogue files.

    The table and its log are in `out_dir`, or in a new folder beside the checkpoints. Each
    source replaces what is stored of it, or adds to it where `modes` says `append`.
    """
    out = out_dir or shared_dir(spark, "raw-payloads")
    files = load(spark, data_dir, LANDED_FILES).where("role = 'primary'")
    return load_files(files, RawTable(spark, out, load(spark, data_dir, EVENT_PAYLOADS)), os.path.join(out, "log"), modes)
