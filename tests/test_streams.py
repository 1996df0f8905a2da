"""Streaming jobs: the final table equals the batch job, and replays change nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from deluge.operators import social as S
from deluge.sources.tables import POST_HITS, POST_PAYLOADS, POST_SIGNALS, load, stream_path
from deluge.streaming import jobs as R
from tests.test_merges import GOOD, LANDED_SCHEMA, METAPHOR, OFF_TOPIC, _payload, _stored

SIGNAL_FIELDS = ["platform", "post_id", "text", "excluded_keywords", "signal_confidence"]


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_signal_stream_equals_refresh_and_replays_cleanly(spark, sf0001):
    schema = load(spark, sf0001, POST_PAYLOADS).schema
    initial = load(spark, sf0001, POST_SIGNALS)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = os.path.join(root, "store")
    source = stream_path(sf0001, POST_PAYLOADS)
    first = R.run_signal_stream(spark, source, schema, initial, store,
                                os.path.join(root, "cp1")).select(*SIGNAL_FIELDS)
    batch = S.refresh_signals(load(spark, sf0001, POST_PAYLOADS), initial,
                              F.current_timestamp()).select(*SIGNAL_FIELDS)
    assert _same(first, batch)
    # A new checkpoint replays every batch id against the same store.
    again = R.run_signal_stream(spark, source, schema, initial, store,
                                os.path.join(root, "cp2")).select(*SIGNAL_FIELDS)
    assert _same(first, again)


def test_edits_over_several_batches_equal_one_refresh(spark, tmp_path):
    # Made-up posts: each batch edits those before it.
    batches = [
        [_payload(1, "a", GOOD), _payload(2, "b", GOOD), _payload(3, "c", GOOD), _payload(4, "d", METAPHOR), _payload(5, "e", GOOD)],
        [_payload(6, "a", GOOD + " again"), _payload(7, "b", METAPHOR), _payload(8, "c", METAPHOR), _payload(9, "e", OFF_TOPIC)],
        [_payload(10, "b", OFF_TOPIC), _payload(11, "c", GOOD), _payload(12, "d", OFF_TOPIC), _payload(2, "a", METAPHOR)],
        [_payload(13, "f", GOOD), _payload(14, "a", OFF_TOPIC)]]
    stored = _stored(spark, [(f"s-{k}", "bluesky", k, f"stored {k}") for k in "abcdz"])
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "landed"))
        streamed = R.run_signal_stream(spark, str(tmp_path / "landed"), spark.createDataFrame([], LANDED_SCHEMA).schema, stored,
                                       str(tmp_path / "store"), str(tmp_path / "checkpoint"), max_files_per_trigger=1)
        landed = spark.createDataFrame([r for b in batches[:i + 1] for r in b], LANDED_SCHEMA)
        refreshed = S.refresh_signals(landed, stored, F.current_timestamp())
        assert _same(streamed.drop("loaded_at"), refreshed.drop("loaded_at"))
    assert {r.post_id: r.text for r in streamed.collect()} == {
        "a": "stored a", "b": "stored b", "c": GOOD, "d": "stored d", "z": "stored z", "f": GOOD}


def test_post_stream_equals_batch_ingest(spark, sf0001):
    schema = load(spark, sf0001, POST_HITS).schema
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streamed = R.run_post_stream(spark, stream_path(sf0001, POST_HITS), schema,
                                 os.path.join(root, "out"), os.path.join(root, "cp"))
    assert _same(streamed, S.post_ingest(load(spark, sf0001, POST_HITS)))


def test_signal_stream_keeps_the_posts_beside_one_without_an_id(spark, sf0001):
    posts = load(spark, sf0001, POST_PAYLOADS)
    # Made up for the test: the first landed post has lost its id and payload.
    first = F.col("seq") == posts.agg(F.min("seq")).first()[0]
    posts = (posts.withColumn("post_id", F.when(first, "").otherwise(F.col("post_id")))
             .withColumn("payload", F.when(first, "{}").otherwise(F.col("payload"))))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    posts.repartition(1).write.parquet(os.path.join(root, "landed"))
    initial = load(spark, sf0001, POST_SIGNALS)
    streamed = R.run_signal_stream(spark, os.path.join(root, "landed"), posts.schema, initial,
                                   os.path.join(root, "store"), os.path.join(root, "cp"))
    refreshed = S.refresh_signals(posts, initial, F.current_timestamp())
    assert _same(streamed.select(*SIGNAL_FIELDS), refreshed.select(*SIGNAL_FIELDS))
