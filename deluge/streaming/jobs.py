"""Structured Streaming forms of post ingest, signal refresh and the daily rollup.

None of the jobs drops late rows. Instead of watermarked state they keep the
complete record in tables and make every micro-batch write idempotent by its
batch id, so a restart from the checkpoint replays a batch to the same result:

* `run_post_stream` writes each batch's first copies under its batch id;
  reading them reduces them to the earliest copy per post.
* `run_signal_stream` writes each batch's scored posts under its batch id;
  reading them merges the current post of every key into the stored signals.
* `run_country_day_stream` keeps the rollup as streaming aggregation state,
  whose size is bounded by countries times days, and writes the small rollup
  as a new version per batch id.

A batch's output goes to a new attempt folder (`v=<batch id>/attempt=<uuid>`)
and counts once Spark's `_SUCCESS` marker is in it. A replayed batch whose
earlier attempt completed is skipped; an attempt cut short by a failure is
ignored by readers and left in place. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deluge.operators import social as S
from deluge.session import list_names, path_exists


def _run(writer, trigger_once: bool = True):
    query = (writer.trigger(availableNow=True) if trigger_once else writer).start()
    query.awaitTermination()
    return query


def _complete(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The completed attempt folder of a batch, or None."""
    folder = os.path.join(root, f"v={batch_id}")
    for name in sorted(list_names(spark, folder)):
        attempt = os.path.join(folder, name)
        if name.startswith("attempt=") and path_exists(spark, os.path.join(attempt, "_SUCCESS")):
            return attempt
    return None


def _write_once(spark: SparkSession, df: DataFrame, root: str, batch_id: int) -> str:
    """Write a batch's rows to a new attempt folder unless one already completed."""
    done = _complete(spark, root, batch_id)
    if done:
        return done
    attempt = os.path.join(root, f"v={batch_id}", f"attempt={uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(attempt)
    return attempt


def _versions(spark: SparkSession, root: str, below: int | None = None) -> list[int]:
    """Batch ids with a completed version under `root`, ascending."""
    out = []
    for name in list_names(spark, root):
        if name.startswith("v="):
            v = int(name.split("=")[1])
            if (below is None or v < below) and _complete(spark, root, v):
                out.append(v)
    return sorted(out)


def _latest(spark: SparkSession, root: str, below: int | None = None) -> str | None:
    done = _versions(spark, root, below)
    return _complete(spark, root, done[-1]) if done else None


def run_post_stream(spark: SparkSession, source: str, schema: StructType, sink: str,
                    checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Classify arriving search-result files and keep the first copy of each post.

    Returns the post records (one per post) after all available input is processed.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    hits = reader.parquet(source)
    records = S.post_records(hits)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _write_once(spark, S.first_copies(batch), sink, batch_id)

    _run(records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    if not _versions(spark, sink):
        return S.post_ingest(spark.createDataFrame([], schema))
    return read_posts(spark, sink)


def read_posts(spark: SparkSession, sink: str) -> DataFrame:
    """The post store: the earliest kept copy per post across all completed batches."""
    paths = [_complete(spark, sink, v) for v in _versions(spark, sink)]
    copies = spark.read.parquet(*paths)
    others = [c for c in copies.columns if c != "post_id"]
    earliest = (copies.groupBy("post_id")
                .agg(F.min_by(F.struct(*others), F.col("_arrival")).alias("_r"))
                .select("post_id", "_r.*"))
    return earliest.select(*S.POST_RECORD_COLUMNS)


def run_signal_stream(spark: SparkSession, source: str, schema: StructType,
                      initial_signals: DataFrame, store: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply arriving landed posts, late ones and edits too, to the signals table.

    Each batch is scored once and written beside the earlier ones, so a batch costs what it
    holds, however large the table is. Returns the table after all available input.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not _complete(spark, store, batch_id):
            posts = S.latest_per_key(batch, S.KEYS)
            _write_once(spark, S.scored_posts(posts, F.current_timestamp()), store, batch_id)

    _run(reader.parquet(source).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    return read_signals(spark, store, initial_signals)


def read_signals(spark: SparkSession, store: str, initial_signals: DataFrame) -> DataFrame:
    """The signals table: the stored signals and, over them, the current post of every key.

    A post that is no longer current, because a later one has its key, has no effect, as if
    all posts had come at once.
    """
    paths = [_complete(spark, store, v) for v in _versions(spark, store)]
    if not paths:
        return initial_signals
    return S.merge_signals(initial_signals, S.latest_per_key(spark.read.parquet(*paths), ["landed_key"]))


def run_country_day_stream(spark: SparkSession, source: str, schema: StructType, sink: str,
                           checkpoint: str, max_files_per_trigger: int | None = None
                           ) -> DataFrame:
    """Keep the per-country, per-day signal rollup current as signals arrive.

    Every row counts however late it is: the aggregation has no watermark, and
    its state is bounded by the number of (country, day) groups.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    signals = reader.parquet(source).where(F.col("created_at").isNotNull())
    rollup = signals.groupBy(F.col("country").alias("_country"),
                             F.to_date("created_at").alias("signal_date")).agg(
        F.count(F.lit(1)).alias("signal_count"),
        F.sum("signal_confidence").alias("_conf_sum"),
        F.count("signal_confidence").alias("_conf_n"),
        F.count_if(F.col("signal_confidence") >= 0.5).alias("high_confidence_count"),
        F.collect_set("platform").alias("_platforms"),
        F.collect_set("language").alias("_languages"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _write_once(spark, batch, sink, batch_id)

    _run(rollup.writeStream.outputMode("complete").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint))
    if not _versions(spark, sink):
        raise ValueError(f"no signal files arrived under {source}")
    return read_country_day(spark, sink)


def read_country_day(spark: SparkSession, sink: str) -> DataFrame:
    """The latest completed rollup with labels and sorted value lists."""
    r = spark.read.parquet(_latest(spark, sink))
    return r.select(F.coalesce(F.col("_country"), F.lit("unknown")).alias("country"),
                    "signal_date", "signal_count",
                    (F.col("_conf_sum") / F.col("_conf_n")).alias("avg_signal_confidence"),
                    "high_confidence_count",
                    F.array_sort("_platforms").alias("platforms"),
                    F.array_sort("_languages").alias("languages"))
