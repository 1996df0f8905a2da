"""Keyed merges against small hand-built tables and brute-force expectations."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from deluge.operators import social as S
from deluge.operators.events import EVENT_COLUMNS, KEYS, merge_events
from deluge.sources.sinks import write_bucketed
from deluge.sources.tables import POST_SIGNALS

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 1, tzinfo=UTC)

# Made-up posts for the test: one relevant flood report, one metaphor and one
# text with no flood word at all.
GOOD = "Flash flood on the river road, rescue boats out in Germany"
METAPHOR = "What a flood of emails this morning"
OFF_TOPIC = "Sunny day at the beach"


def _payload(seq, post_id, text, batch="b1"):
    body = {"platform": "bluesky", "post_id": post_id, "created_at": "2026-01-01T10:00:00Z",
            "text": text, "matched_keywords": ["flood"] if "flood" in text.lower() else [],
            "matched_context_terms": [], "matched_strong_terms": [], "excluded_keywords": [],
            "filter_score": 0.6, "source_confidence": 0.6}
    return (seq, "bluesky", post_id, "u", "f", batch, T0, json.dumps(body))


def _stored(spark, rows):
    """Signal rows with the given keys and texts; other fields take fixed values."""
    base = spark.createDataFrame(rows, "id string, platform string, post_id string, text string")
    filled = []
    for name in S.SIGNAL_COLUMNS:
        if name in base.columns:
            filled.append(F.col(name))
        elif name in ("matched_keywords", "excluded_keywords"):
            filled.append(F.array(F.lit("flood")).alias(name) if name == "matched_keywords"
                          else F.array().cast("array<string>").alias(name))
        elif name == "geometry":
            filled.append(F.lit(None).cast("struct<lon:double,lat:double>").alias(name))
        elif name in ("created_at", "ingested_at", "loaded_at"):
            filled.append(F.lit(T0).cast("timestamp").alias(name))
        elif name in ("flood_relevance_score", "location_confidence", "signal_confidence",
                      "latitude", "longitude"):
            filled.append(F.lit(0.5).alias(name))
        else:
            filled.append(F.lit(None).cast("string").alias(name))
    return base.select(*filled)


LANDED_SCHEMA = ("seq bigint, platform string, post_id string, source_url string, "
                 "file_path string, batch_id string, ingested_at timestamp, payload string")


def test_refresh_replaces_deletes_and_keeps(spark):
    stored = _stored(spark, [
        ("s-a1", "bluesky", "a", "old a"), ("s-a2", "bluesky", "a", "old a again"),
        ("s-b", "bluesky", "b", "old b"), ("s-c", "bluesky", "c", "old c"),
        ("s-d", "bluesky", "d", "old d"), ("s-f", "bluesky", "f", "old f"),
    ])
    landed = spark.createDataFrame([
        _payload(1, "b", GOOD), _payload(2, "c", METAPHOR), _payload(3, "d", OFF_TOPIC),
        _payload(4, "e", GOOD), _payload(5, "f", GOOD), _payload(6, "f", METAPHOR, "b2"),
        _payload(7, "g", OFF_TOPIC),
    ], LANDED_SCHEMA)
    out = S.refresh_signals(landed, stored, F.lit(T0))
    got = sorted((r["post_id"], r["text"]) for r in out.collect())
    # Brute force: a keeps both stored copies (no current post), b and e take the
    # new text, c and f are deleted (current post excluded), d keeps its stored row
    # (current post fails for want of a keyword), g is never inserted.
    expected = sorted([("a", "old a"), ("a", "old a again"), ("b", GOOD), ("d", "old d"),
                       ("e", GOOD)])
    assert got == expected
    assert out.columns == list(S.SIGNAL_COLUMNS)
    again = S.refresh_signals(landed, out, F.lit(T0))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_refresh_over_stored_tables_is_stable(spark, sf0001):
    landed = spark.read.parquet(f"{sf0001}/post_payloads.parquet")
    stored = spark.read.parquet(f"{sf0001}/{POST_SIGNALS}.parquet")
    once = S.refresh_signals(landed, stored, F.lit(T0))
    twice = S.refresh_signals(landed, once, F.lit(T0))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    # Every admitted key appears once; stored keys never touched are all still there.
    touched = S.latest_per_key(landed, ["platform", "post_id"]).select("platform", "post_id")
    untouched = stored.join(touched, ["platform", "post_id"], "left_anti")
    assert untouched.join(once, "id", "left_anti").count() == 0


def test_raw_post_upsert_rejects_batches_with_empty_ids(spark):
    landed = spark.createDataFrame([
        _payload(1, "a", GOOD, "b1"), _payload(2, "a", OFF_TOPIC, "b2"),
        _payload(3, "b", GOOD, "b3"), _payload(4, "", GOOD, "b3"),
    ], LANDED_SCHEMA)
    out = S.raw_post_upsert(landed)
    assert sorted((r["post_id"], r["seq"]) for r in out.collect()) == [("a", 2)]


def test_rejected_batches_are_reported(spark, caplog):
    landed = spark.createDataFrame([
        _payload(1, "a", GOOD, "b1"), _payload(2, " ", GOOD, "b2"), _payload(3, "", GOOD, "b3"),
    ], LANDED_SCHEMA)
    with caplog.at_level("ERROR", logger="deluge"):
        assert S.report_rejected_batches(landed) == ["b2", "b3"]
    assert "rejected 2 post batch(es)" in caplog.text
    assert S.report_rejected_batches(landed.where(F.col("batch_id") == "b1")) == []


HITS_SCHEMA = ("uri string, record struct<text:string,createdAt:string,langs:array<string>>, "
               "indexed_at string, batch_id string, fetched_at timestamp")


def test_post_time_window_bounds(spark):
    # Made-up search hits: times with a zone offset, a missing createdAt falling back to
    # indexed_at, and one unparsable time.
    fetched = dt.datetime(2026, 1, 4, 0, 0, tzinfo=UTC)
    hits = spark.createDataFrame([
        ("u1", ("a", "2026-01-01T00:00:00Z", ["en"]), None, "b", fetched),
        ("u2", ("b", "2026-01-02T01:00:00+01:00", ["en"]), None, "b", fetched),
        ("u3", ("c", "", ["en"]), "2026-01-03T12:00:00Z", "b", fetched),
        ("u4", ("d", "not a time", ["en"]), None, "b", fetched),
    ], HITS_SCHEMA)

    def uris(**kw):
        return sorted(r["uri"] for r in S.post_time_window(hits, **kw).collect())
    since = F.lit("2026-01-02T00:00:00Z").cast("timestamp")
    until = F.lit("2026-01-03T12:00:00Z").cast("timestamp")
    # [since, until): u2 is exactly at since, u3 exactly at until (excluded).
    assert uris(as_of=F.col("fetched_at"), since=since, until=until) == ["u2"]
    # 72 hours before each hit's fetch time: from 2026-01-01T00:00Z inclusive.
    assert uris(as_of=F.col("fetched_at")) == ["u1", "u2", "u3"]
    assert uris(as_of=F.col("fetched_at"), lookback_hours=24) == ["u3"]
    # No lookback and no since: no lower bound.
    assert uris(as_of=F.col("fetched_at"), lookback_hours=0) == ["u1", "u2", "u3"]


def test_event_merge_keeps_stored_rows_without_an_id(spark, sf0001):
    stored = spark.read.parquet(f"{sf0001}/hazard_events.parquet")
    keyed = stored.where("source_event_id is not null")
    nameless = keyed.limit(7).withColumn("source_event_id", F.lit(None).cast("string"))
    merged = merge_events(stored.limit(0).withColumn("seq", F.lit(0)), keyed.unionByName(nameless),
                          F.current_timestamp())
    assert merged.where("source_event_id is null").count() == 7
    assert merged.count() == 7 + keyed.select("source", "source_event_id").distinct().count()


def test_event_merge_replaces_adds_and_keeps(spark, tmp_path):
    """Whole rows are replaced, nulls too; the highest seq wins, and a bucketed table stays in place."""
    fields = {"source": "string", "source_event_id": "string", "date_start": "timestamp_ntz", "country": "string", "deaths": "long"}
    stored_schema = spark.createDataFrame([], ", ".join(
        f"{c} {'timestamp' if c == 'loaded_at' else fields.get(c, 'struct<lon:double,lat:double>' if c == 'geometry' else 'string')}"
        for c in EVENT_COLUMNS)).schema

    def table(rows, *more):
        frame = spark.createDataFrame([dict(zip(("source", "source_event_id", "date_start", "country", "deaths", *more), r)) for r in rows],
                                      ", ".join([f"{c} {t}" for c, t in fields.items()] + [f"{m} {'long' if m == 'seq' else 'timestamp'}" for m in more]))
        return frame.select(*(F.col(f.name).cast(f.dataType) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name)
                              for f in stored_schema), *(m for m in more if m == "seq"))

    day, later = dt.datetime(2020, 1, 1), T0 + dt.timedelta(days=1)
    stored = table([("A", "1", day, "Chad", 5, T0), ("A", "2", day, "Peru", 6, T0), ("A", "2", day, "Peru", 7, later), ("A", "3", day, "Mali", 8, T0)],
                   "loaded_at")
    stored = write_bucketed(stored, spark, "events", KEYS, 8, str(tmp_path / "events"))
    new = table([("A", "1", day, "Chad", 1, 3), ("A", "1", day, None, None, 9), ("A", "1", day, "Chad", 2, 4), ("B", "1", day, "Fiji", 3, 1),
                 ("A", "3", None, "Mali", 0, 5), ("A", " ", day, "Mali", 0, 6)], "seq")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = merge_events(new, stored, F.lit(later))
        plan = merged._jdf.queryExecution().sparkPlan().toString() + merged._jdf.queryExecution().executedPlan().toString()
        found = {(r.source, r.source_event_id): (r.country, r.deaths) for r in merged.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found == {("A", "1"): (None, None), ("B", "1"): ("Fiji", 3), ("A", "2"): ("Peru", 7), ("A", "3"): ("Mali", 8)}
    assert merged.count() == 4 and "Bucketed: true" in plan
