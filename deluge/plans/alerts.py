"""Alerts and incidents from the stored tables under `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deluge.operators import alerts as A
from deluge.operators import events as E
from deluge.plans.events import UNIQUE_EVENTS_SQL
from deluge.sources.tables import HAZARD_EVENTS, POST_SIGNALS, load


def flood_alerts(spark: SparkSession, data_dir: str, min_high_confidence: int = 2) -> DataFrame:
    """Country-days of strong flood chatter that no catalogued event explains."""
    return A.flood_alerts(load(spark, data_dir, POST_SIGNALS), E.unique_events(load(spark, data_dir, HAZARD_EVENTS)),
                          min_high_confidence)


def social_incidents(spark: SparkSession, data_dir: str, gap_hours: float = 24) -> DataFrame:
    """Signals clustered by place and time into candidate flood incidents."""
    return A.social_incidents(load(spark, data_dir, POST_SIGNALS), gap_hours)


# ------------------------------------------------------------- results as SQL

LATEST_SIGNALS_SQL = """
SELECT * FROM post_signals
QUALIFY row_number() OVER (PARTITION BY platform, post_id ORDER BY loaded_at DESC NULLS LAST, id) = 1
"""

FLOOD_ALERTS_SQL = f"""
WITH u AS ({UNIQUE_EVENTS_SQL}),
e AS (SELECT lower(country) AS country, date_start, CAST(date_start AS DATE) - 1 AS lo,
             CAST(coalesce(date_end, date_start) AS DATE) + 3 AS hi
      FROM u WHERE country IS NOT NULL AND date_start IS NOT NULL),
d AS (SELECT lower(country) AS country, CAST(created_at AS DATE) AS signal_date, count(*) AS signal_count,
             count(*) FILTER (WHERE signal_confidence >= 0.5) AS high_confidence_count
      FROM ({LATEST_SIGNALS_SQL}) s WHERE country IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2)
SELECT d.*, (SELECT max(date_start) FROM e WHERE e.country = d.country AND e.date_start < d.signal_date + 1) AS last_event_start
FROM d WHERE high_confidence_count >= 2
  AND NOT EXISTS (SELECT 1 FROM e WHERE e.country = d.country AND d.signal_date BETWEEN lo AND hi)
"""

SOCIAL_INCIDENTS_SQL = f"""
WITH s AS (SELECT coalesce(h3_index, lower(country)) AS place, * FROM ({LATEST_SIGNALS_SQL}) l WHERE signal_confidence > 0),
g AS (SELECT *, coalesce(created_at - lag(created_at) OVER w > INTERVAL 24 HOUR, true) AS opens
      FROM s WHERE place IS NOT NULL WINDOW w AS (PARTITION BY place ORDER BY created_at)),
n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY place ORDER BY created_at) AS nr FROM g),
i AS (SELECT place, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS signal_count,
             count(DISTINCT author_id_hash) AS author_count, list_sort(list(DISTINCT platform)) AS platforms,
             avg(signal_confidence) AS avg_signal_confidence
      FROM n GROUP BY place, nr)
SELECT *, 0.4 * least(avg_signal_confidence, 1) + 0.25 * signal_count / (signal_count + 5)
          + 0.2 * author_count / (author_count + 3) + 0.15 * len(platforms) / (len(platforms) + 1) AS incident_confidence
FROM i
"""
