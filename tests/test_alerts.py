"""Alerts and incidents against SQL over made-up rows, with ties, missing places and a hot country."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest

from deluge.plans import alerts

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    path, rng = str(tmp_path_factory.mktemp("tables")), random.Random(9)
    country = lambda: rng.choice(["India"] * 5 + ["INDIA", "Peru", "Fiji", None, None])
    hours = lambda days: T0 + dt.timedelta(hours=rng.choice([6, 12, 24]) * rng.randint(0, 4 * days))  # many gaps of just 24 hours
    signals = [(f"s{i}", rng.choice(["bluesky", "mastodon"]), f"p{rng.randint(0, 900)}", hours(60), rng.choice([T0, T0, hours(2), None]),
                country(), rng.choice(["x1", "x2", None, None, None]), rng.choice([0.0, 0.5, 0.9, 1.2, None]), rng.choice(["a", "b", "c", None]))
               for i in range(1500)]
    spark.createDataFrame(signals, "id string, platform string, post_id string, created_at timestamp, loaded_at timestamp, country string, "
                          "h3_index string, signal_confidence double, author_id_hash string").write.parquet(f"{path}/post_signals.parquet")
    day = lambda: (T0 + dt.timedelta(days=rng.randint(-5, 240), hours=rng.randint(0, 23))).replace(tzinfo=None)
    events = [(f"e{i}", "EM-DAT", str(i), rng.choice([day(), day(), None]), rng.choice([None, day()]), country()) for i in range(12)]
    spark.createDataFrame(events, "id string, source string, source_event_id string, date_start timestamp_ntz, date_end timestamp_ntz, "
                          "country string").write.parquet(f"{path}/hazard_events.parquet")
    return path


@pytest.mark.parametrize("query, sql", [(alerts.flood_alerts, alerts.FLOOD_ALERTS_SQL), (alerts.social_incidents, alerts.SOCIAL_INCIDENTS_SQL)])
def test_made_up_rows_give_what_the_sql_says(spark, tables, query, sql):
    with duckdb.connect() as db:
        db.execute("SET TimeZone = 'UTC'")
        for name in ("post_signals", "hazard_events"):
            db.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet/*.parquet')")
        cursor = db.execute(sql)
        names, want = [c[0] for c in cursor.description], cursor.fetchall()
    plain = lambda v: round(v, 9) if isinstance(v, float) else v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v
    found = query(spark, tables)
    assert len(want) > 20 and sorted(found.columns) == sorted(names)
    rows = lambda records: sorted(repr([plain(v) for v in r]) for r in records)
    assert rows(found.select(*names).collect()) == rows(want)
