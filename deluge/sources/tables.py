"""Reading the stored tables by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from deluge.session import prepare

HAZARD_EVENTS = "hazard_events"
POST_SIGNALS = "post_signals"
EVENT_PAYLOADS = "event_payloads"
POST_PAYLOADS = "post_payloads"
POST_HITS = "post_hits"
INGEST_RUNS = "ingest_runs"
LANDED_FILES = "landed_files"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table; filters and projections push into the scan."""
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """A path pattern a file stream can watch for one stored table.

    File streams watch folders or globs, so a table stored as one file is given
    as a one-file glob.
    """
    return os.path.join(data_dir, f"{name}.parque[t]")
