"""Evidence from running totals against a summary of all matched pairs, on made-up events and signals."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from deluge.operators.matching import event_evidence, match_signals

DAY = dt.datetime(2024, 3, 1)


def test_totals_equal_the_summary_of_all_pairs(spark):
    rng = random.Random(4)
    place = lambda: (rng.choice(["India", "INDIA", "india", "Peru", None]), rng.choice(["x1", "x2", "x3", None]))
    # Whole days, so that many signals lie on a window's first or last moment.
    time = lambda: DAY + dt.timedelta(days=rng.randint(0, 60))
    events = []
    for i in range(150):
        start = time()
        end = rng.choice([None, start, start + dt.timedelta(days=rng.randint(-6, 30))])
        events.append((f"e{i}", rng.choice([start] * 9 + [None]), end, *place()))
    signals = [(f"s{i}", rng.choice([time()] * 9 + [None]), rng.choice([0.58, 0.1, 1.2, 0.0, None, 1 / 3]),
                rng.choice(["bluesky", "mastodon", None]), *place()) for i in range(600)]
    events = spark.createDataFrame(events, "id string, date_start timestamp_ntz, date_end timestamp_ntz, country string, h3_index string")
    signals = spark.createDataFrame(signals, "id string, created_at timestamp, signal_confidence double, platform string, country string, h3_index string")
    want = {r.event_id: r for r in match_signals(events, signals).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("created_at").alias("first"), F.max("created_at").alias("last"),
        F.avg("signal_confidence").alias("mean"), F.array_sort(F.collect_set("platform")).alias("platforms")).collect()}
    found = {r.event_id: r for r in event_evidence(events, signals).collect()}
    assert len(want) > 80 and found.keys() == want.keys()
    for key, r in want.items():
        got = found[key]
        assert got[1:4] == r[1:4] and got.social_platforms == r.platforms and abs(got.avg_social_signal_confidence - r.mean) < 1e-12
