"""Logs, snapshots and the daily run: what is written, and that a second run adds nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from deluge.plans import jobs
from deluge.sources import sinks
from deluge.sources.tables import POST_HITS, POST_PAYLOADS, POST_SIGNALS, load


def _tree(path) -> dict[str, float]:
    return {os.path.join(d, n): os.path.getmtime(os.path.join(d, n)) for d, _, names in os.walk(path) for n in names
            if n.startswith("part-")}


def test_a_second_log_run_adds_nothing(spark, sf0001, tmp_path):
    log = jobs.ingestion_log(spark, sf0001, str(tmp_path))
    written = spark.read.parquet(str(tmp_path))
    assert written.count() == log.where("not logged").count() > 0
    jobs.ingestion_log(spark, sf0001, str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == written.count()


def test_snapshots_keep_their_paths_and_content(spark, sf0001, tmp_path):
    first = jobs.snapshot_export(spark, sf0001, str(tmp_path)).orderBy("batch_id").collect()
    files = _tree(tmp_path)
    assert jobs.snapshot_export(spark, sf0001, str(tmp_path)).orderBy("batch_id").collect() == first and _tree(tmp_path) == files
    posts = load(spark, sf0001, POST_PAYLOADS)
    for row in first:
        held = [r.value for r in spark.read.text(row.path).collect()]
        assert sorted(held) == sorted(r.payload for r in posts.where(F.col("batch_id") == row.batch_id).collect())
        assert len(held) == row.record_count
    [months] = [os.path.join(tmp_path, "flood_events_by_month", n) for n in os.listdir(tmp_path / "flood_events_by_month")]
    rows = [r.month or "none" for r in spark.read.option("header", True).csv(months).collect()]
    assert rows == sorted(set(rows)) and len(rows) > 12


def test_batch_ids_with_odd_characters_get_a_folder_of_their_own(spark, tmp_path):
    rows = spark.createDataFrame([("a:b/c%3A", "{}"), ("a b=é", "1"), ("a b=é", "2")], "batch_id string, payload string")
    for _ in range(2):
        found = {r.batch_id: (r.record_count, spark.read.text(r.path).count()) for r in sinks.snapshot_batches(rows, str(tmp_path / "x")).collect()}
    assert found == {"a:b/c%3A": (1, 1), "a b=é": (2, 2)}


def test_a_searched_post_becomes_a_signal(spark, sf0001, tmp_path):
    report = jobs.daily_run(spark, sf0001, str(tmp_path))
    assert report.count() >= 15
    old = load(spark, sf0001, POST_PAYLOADS).select("post_id").union(load(spark, sf0001, POST_SIGNALS).select("post_id"))
    found = load(spark, sf0001, POST_HITS).select(F.col("uri").alias("post_id")).join(old, "post_id", "left_anti").distinct()
    assert spark.read.parquet(str(tmp_path / "post_signals")).join(found, "post_id").count() > 0
