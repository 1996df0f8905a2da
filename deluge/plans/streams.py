"""Streaming jobs over the stored tables, run until all available input is done."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from deluge.session import shared_dir
from deluge.sources.tables import POST_HITS, POST_PAYLOADS, POST_SIGNALS, load, stream_path
from deluge.streaming import jobs as R


def _locations(spark: SparkSession, purpose: str, work_dir: str | None) -> tuple[str, str]:
    base = work_dir or shared_dir(spark, purpose)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def stream_signals(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streaming post ingest over the landed search hits; equals the batch result."""
    schema = load(spark, data_dir, POST_HITS).schema
    sink, checkpoint = _locations(spark, "stream-posts", work_dir)
    return R.run_post_stream(spark, stream_path(data_dir, POST_HITS), schema, sink, checkpoint)


def stream_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Streaming signal refresh over the landed posts, starting from the stored signals."""
    schema = load(spark, data_dir, POST_PAYLOADS).schema
    store, checkpoint = _locations(spark, "stream-signals", work_dir)
    signals = R.run_signal_stream(spark, stream_path(data_dir, POST_PAYLOADS), schema,
                                  load(spark, data_dir, POST_SIGNALS), store, checkpoint)
    return signals.select("id", "platform", "post_id", "created_at", "text", "matched_keywords",
                          "excluded_keywords", "flood_relevance_score", "location_confidence",
                          "signal_confidence", "place_name", "country", "h3_index", "loaded_at")


def stream_country_day(spark: SparkSession, data_dir: str,
                       work_dir: str | None = None) -> DataFrame:
    """Streaming per-country, per-day rollup over the stored signals."""
    schema = load(spark, data_dir, POST_SIGNALS).schema
    sink, checkpoint = _locations(spark, "stream-country-day", work_dir)
    return R.run_country_day_stream(spark, stream_path(data_dir, POST_SIGNALS), schema, sink,
                                    checkpoint)
