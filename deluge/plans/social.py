"""Signal-side jobs over the stored tables under `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deluge.functions.cleaning import geojson_point
from deluge.operators import events as E
from deluge.operators import marts as M
from deluge.operators import matching as X
from deluge.operators import social as S
from deluge.plans.events import UNIQUE_EVENTS_SQL
from deluge.session import lasting_dir
from deluge.sources.raw_table import new_batch_id
from deluge.sources.sinks import append_log, write_bucketed, write_fresh
from deluge.sources.tables import (HAZARD_EVENTS, POST_HITS, POST_PAYLOADS, POST_SIGNALS,
                                   load)


def _signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, POST_SIGNALS)


def _unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.unique_events(load(spark, data_dir, HAZARD_EVENTS))


def classify_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flood relevance of every stored signal text, with reason, score and evidence."""
    return S.classify_posts(_signals(spark, data_dir).select("id", "text")).drop("text")


def locate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and place name inferred from every stored signal text."""
    located = S.locate_text(_signals(spark, data_dir).select("id", "text"))
    return located.select("id", F.col("inferred_country").alias("country"),
                          F.col("inferred_place_name").alias("place_name"))


def conform_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed post payloads re-screened, located and scored, one row per landed row."""
    return S.conform_posts(load(spark, data_dir, POST_PAYLOADS)).select(
        "seq", "platform", "post_id", "source_event_id", "created_at", "text",
        "excluded_keywords", "flood_relevance_score", "source_confidence",
        "location_confidence", "signal_confidence", "place_name", "country")


def admit_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored signals split into admitted rows and rows with the first failed rule.

    Rejected signals are written to a table of their own with the reason.
    """
    checked = S.admit_signals(_signals(spark, data_dir))
    write_fresh(checked.where("not admitted").drop("admitted"), spark, "rejected-signals")
    return checked.select("id", "admitted", "reason")


def signal_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals table after re-scoring every current post and retracting excluded ones.

    The table is written to a new folder, bucketed by key for the next refresh.
    """
    signals = S.refresh_signals(load(spark, data_dir, POST_PAYLOADS), _signals(spark, data_dir), F.current_timestamp())
    return write_bucketed(signals, spark, "post-signals", S.KEYS)


def ingest_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the relevant posts of the search hits as one landed batch and log it: (records, landed rows)."""
    started, batch = F.current_timestamp(), new_batch_id(S.SEARCH_PLATFORM)
    records = write_fresh(S.post_ingest(load(spark, data_dir, POST_HITS)), spark, "post-records")
    last = load(spark, data_dir, POST_PAYLOADS).agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    landed = write_fresh(S.landed_posts(records, batch, last), spark, "landed-posts", out_dir)
    append_log(landed.agg(F.count(F.lit(1)).alias("rows_ingested")).select(
        F.lit(batch).alias("batch_id"), F.lit(S.SEARCH_PLATFORM).alias("source"), "rows_ingested", F.lit("success").alias("status"),
        started.alias("started_at"), F.current_timestamp().alias("finished_at")), lasting_dir(spark, "post-ingest-log"))
    return records, landed


def post_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevant posts from the search hits, one classified record per post, landed as a raw batch."""
    return ingest_posts(spark, data_dir)[0]


def distinct_posts(spark: SparkSession, data_dir: str, max_posts: int | None = None) -> DataFrame:
    """First kept copy of each searched post, in arrival order."""
    return S.distinct_posts(load(spark, data_dir, POST_HITS), max_posts)


def post_time_window(spark: SparkSession, data_dir: str, as_of=None, since=None, until=None,
                     lookback_hours: int = 72) -> DataFrame:
    """Search hits created within a half-open window.

    Without an explicit clock, the lookback runs from the time of the latest fetch.
    """
    hits = load(spark, data_dir, POST_HITS)
    if as_of is None:
        as_of = hits.agg(F.date_format(F.max("fetched_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    return S.post_time_window(hits, F.lit(as_of).cast("timestamp"),
                              F.lit(since).cast("timestamp") if since else None,
                              F.lit(until).cast("timestamp") if until else None,
                              lookback_hours)


def raw_post_upsert(spark: SparkSession, data_dir: str, stored: DataFrame | None = None) -> DataFrame:
    """The raw post store after merging every accepted landed batch, written bucketed by key.

    Batches holding a row with an empty post id are rejected whole, and their ids
    are reported as an error on the `deluge` logger before the merge is returned.
    """
    landed = load(spark, data_dir, POST_PAYLOADS)
    S.report_rejected_batches(landed)
    return write_bucketed(S.raw_post_upsert(landed, stored), spark, "raw-posts", S.KEYS)


def match_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (unique event, signal) pair close in space and time."""
    return X.match_signals(_unique(spark, data_dir), _signals(spark, data_dir))


def event_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unique event, a summary of the signals that match it."""
    return X.event_evidence(_unique(spark, data_dir), _signals(spark, data_dir))


def events_with_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unique event with its social corroboration attached."""
    unique = _unique(spark, data_dir)
    evidence = X.event_evidence(unique, _signals(spark, data_dir))
    return X.events_with_signals(unique, evidence).select(
        "id", "source", "source_event_id", "date_start", "date_end", "country", "h3_index",
        "severity", "social_signal_count", "first_social_signal_at", "latest_social_signal_at",
        "avg_social_signal_confidence", "social_platforms")


def signals_by_country_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily chatter per country: volume, confidence, platforms and languages."""
    return M.signals_by_country_day(_signals(spark, data_dir))


def signals_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per platform: volume, location coverage, mean confidence and time range."""
    return M.signals_by_platform(_signals(spark, data_dir))


def signal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per platform: signals with a country, coordinates and a cell."""
    return M.signal_coverage(_signals(spark, data_dir))


def headline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row headline of events, sources, impacts, signals and month span."""
    return M.headline_totals(_unique(spark, data_dir), _signals(spark, data_dir))


def signals_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored signals without the raw payload, located by GeoJSON point text."""
    return E.with_geojson(_signals(spark, data_dir).select(*S.SIGNAL_COLUMNS).drop("raw_payload"))


def geojson_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """GeoJSON text of every event and signal point."""
    ev = load(spark, data_dir, HAZARD_EVENTS).select(
        F.lit(HAZARD_EVENTS).alias("table_name"), "id",
        geojson_point(F.col("geometry")).alias("geojson"))
    sg = _signals(spark, data_dir).select(
        F.lit(POST_SIGNALS).alias("table_name"), "id",
        geojson_point(F.col("geometry")).alias("geojson"))
    return ev.unionByName(sg)


def hex_index(spark: SparkSession, data_dir: str, resolution: int = 7) -> DataFrame:
    """Hexagonal cell of every event and signal point, one scheme for both tables."""
    from deluge.functions.spatial import hex_cell

    def cells(name: str) -> DataFrame:
        return load(spark, data_dir, name).select(
            F.lit(name).alias("table_name"), "id",
            hex_cell(F.col("latitude"), F.col("longitude"), resolution).alias("cell"))

    return cells(HAZARD_EVENTS).unionByName(cells(POST_SIGNALS))


def signal_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per platform: raw posts landed against signals staged."""
    raw = (load(spark, data_dir, POST_PAYLOADS).groupBy("platform")
           .agg(F.count_distinct("platform", "post_id").alias("raw_posts")))
    staged = _signals(spark, data_dir).groupBy("platform").agg(
        F.count(F.lit(1)).alias("staged_signals"),
        F.round(F.avg("signal_confidence"), 3).alias("avg_confidence"),
        F.count("country").alias("with_country"),
        F.count("place_name").alias("with_place"))
    zero = F.lit(0).cast("bigint")
    return raw.join(staged, raw["platform"].eqNullSafe(staged["platform"]), "full").select(
        F.coalesce(raw["platform"], staged["platform"]).alias("platform"),
        F.coalesce("raw_posts", zero).alias("raw_posts"),
        F.coalesce("staged_signals", zero).alias("staged_signals"),
        "avg_confidence",
        F.coalesce("with_country", zero).alias("with_country"),
        F.coalesce("with_place", zero).alias("with_place"))


# ------------------------------------------------------------- results as SQL

MATCH_SIGNALS_SQL = """
WITH u AS ({unique}),
s AS (SELECT * FROM post_signals WHERE signal_confidence > 0)
SELECT u.id AS event_id, s.id AS signal_id, s.created_at, s.signal_confidence, s.platform,
       coalesce(u.h3_index = s.h3_index, false) AS by_cell,
       coalesce(lower(u.country) = lower(s.country), false) AS by_country
FROM u JOIN s
  ON s.created_at >= CAST(u.date_start AS TIMESTAMPTZ) - INTERVAL 1 DAY
 AND s.created_at <= CAST(coalesce(u.date_end, u.date_start) AS TIMESTAMPTZ) + INTERVAL 3 DAY
 AND (u.h3_index = s.h3_index OR lower(u.country) = lower(s.country))
""".replace("{unique}", UNIQUE_EVENTS_SQL)

SIGNALS_BY_PLATFORM_SQL = """
SELECT platform, count(*) AS signal_count, count(country) AS with_country,
       count(h3_index) AS with_h3, avg(signal_confidence) AS avg_signal_confidence,
       min(created_at) AS earliest_signal, max(created_at) AS latest_signal
FROM post_signals GROUP BY platform
"""

SIGNALS_BY_COUNTRY_DAY_SQL = """
SELECT coalesce(country, 'unknown') AS country, signal_date, signal_count,
       avg_signal_confidence, high_confidence_count, platforms, languages
FROM (
  SELECT country, CAST(created_at AS DATE) AS signal_date, count(*) AS signal_count,
         avg(signal_confidence) AS avg_signal_confidence,
         count(*) FILTER (WHERE signal_confidence >= 0.5) AS high_confidence_count,
         coalesce(list_sort(list_distinct(list(platform) FILTER (WHERE platform IS NOT NULL))),
                  []::VARCHAR[]) AS platforms,
         coalesce(list_sort(list_distinct(list(language) FILTER (WHERE language IS NOT NULL))),
                  []::VARCHAR[]) AS languages
  FROM post_signals WHERE created_at IS NOT NULL GROUP BY 1, 2)
"""

EVENT_EVIDENCE_SQL = f"""
SELECT event_id, count(*) AS social_signal_count, min(created_at) AS first_social_signal_at,
       max(created_at) AS latest_social_signal_at,
       avg(signal_confidence) AS avg_social_signal_confidence,
       coalesce(list_sort(list_distinct(list(platform) FILTER (WHERE platform IS NOT NULL))),
                []::VARCHAR[]) AS social_platforms
FROM ({MATCH_SIGNALS_SQL}) m GROUP BY event_id
"""

SIGNAL_COVERAGE_SQL = """
SELECT platform, count(*) AS rows, count(country) AS with_country,
       count(latitude) AS with_latitude, count(h3_index) AS with_h3,
       avg(signal_confidence) AS avg_signal_confidence,
       min(created_at) AS earliest_signal, max(created_at) AS latest_signal
FROM post_signals GROUP BY platform
"""

HEADLINE_TOTALS_SQL = f"""
WITH u AS ({UNIQUE_EVENTS_SQL})
SELECT (SELECT count(*) FROM u) AS total_events,
       (SELECT count(DISTINCT source) FROM u) AS active_sources,
       (SELECT CAST(coalesce(sum(deaths), 0) AS BIGINT) FROM u) AS total_deaths,
       (SELECT CAST(coalesce(sum(displaced), 0) AS BIGINT) FROM u) AS total_displaced,
       (SELECT count(*) FROM post_signals) AS total_signals,
       (SELECT CAST(date_trunc('month', min(date_start)) AS DATE) FROM u) AS first_month,
       (SELECT CAST(date_trunc('month', max(date_start)) AS DATE) FROM u) AS last_month
"""

SIGNAL_FUNNEL_SQL = """
WITH r AS (SELECT platform, count(DISTINCT post_id) AS raw_posts FROM post_payloads
           GROUP BY platform),
s AS (SELECT platform, count(*) AS n, avg(signal_confidence) AS c,
             count(country) AS with_country, count(place_name) AS with_place
      FROM post_signals GROUP BY platform)
SELECT coalesce(r.platform, s.platform) AS platform, coalesce(r.raw_posts, 0) AS raw_posts,
       coalesce(s.n, 0) AS staged_signals,
       round(CAST(s.c AS DECIMAL(38, 12)), 3)::DOUBLE AS avg_confidence,
       coalesce(s.with_country, 0) AS with_country, coalesce(s.with_place, 0) AS with_place
FROM r FULL JOIN s ON r.platform = s.platform
"""

RAW_POST_UPSERT_SQL = """
WITH bad AS (SELECT DISTINCT batch_id FROM post_payloads
             WHERE coalesce(trim(post_id), '') = ''),
good AS (SELECT * FROM post_payloads WHERE batch_id NOT IN (SELECT batch_id FROM bad)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY platform, post_id ORDER BY seq DESC) AS rn
           FROM good)
SELECT seq, platform, post_id, source_url, file_path, batch_id, ingested_at, payload
FROM ranked WHERE rn = 1
"""

EVENTS_WITH_SIGNALS_SQL = f"""
SELECT u.id, u.source, u.source_event_id, u.date_start, u.date_end, u.country, u.h3_index,
       u.severity, coalesce(e.social_signal_count, 0) AS social_signal_count,
       e.first_social_signal_at, e.latest_social_signal_at, e.avg_social_signal_confidence,
       coalesce(e.social_platforms, []::VARCHAR[]) AS social_platforms
FROM ({UNIQUE_EVENTS_SQL}) u LEFT JOIN ({EVENT_EVIDENCE_SQL}) e ON u.id = e.event_id
"""

POST_TIME_WINDOW_SQL = """
SELECT uri, batch_id, t AS post_time
FROM (SELECT uri, batch_id, try_cast(coalesce(nullif(record.createdAt, ''), indexed_at) AS TIMESTAMPTZ) AS t
      FROM post_hits)
WHERE t >= (SELECT max(fetched_at) FROM post_hits) - INTERVAL 72 HOUR
"""

ADMIT_SIGNALS_SQL = """
SELECT id, reason IS NULL AS admitted, reason FROM (
  SELECT id, CASE
    WHEN coalesce(platform, '') = '' THEN 'missing_platform'
    WHEN coalesce(post_id, '') = '' THEN 'missing_post_id'
    WHEN created_at IS NULL THEN 'missing_created_at'
    WHEN coalesce(len(matched_keywords), 0) = 0 THEN 'no_keyword'
    WHEN coalesce(len(excluded_keywords), 0) > 0 THEN 'excluded'
    WHEN coalesce(flood_relevance_score, 0) <= 0 THEN 'zero_relevance'
    WHEN coalesce(signal_confidence, 0) <= 0 THEN 'zero_confidence'
  END AS reason
  FROM post_signals)
"""

GEOJSON_POINTS_SQL = """
SELECT 'hazard_events' AS table_name, id,
       CASE WHEN geometry IS NOT NULL THEN '{"type":"Point","coordinates":[' ||
            CAST(geometry.lon AS VARCHAR) || ',' || CAST(geometry.lat AS VARCHAR) || ']}' END
       AS geojson
FROM hazard_events
UNION ALL
SELECT 'post_signals', id,
       CASE WHEN geometry IS NOT NULL THEN '{"type":"Point","coordinates":[' ||
            CAST(geometry.lon AS VARCHAR) || ',' || CAST(geometry.lat AS VARCHAR) || ']}' END
FROM post_signals
"""

SIGNALS_FLAT_SQL = """
SELECT id, platform, post_id, source_event_id, created_at, ingested_at, text, language, url, author_id_hash,
       matched_keywords, excluded_keywords, flood_relevance_score, location_confidence, signal_confidence,
       place_name, country, latitude, longitude,
       CASE WHEN geometry IS NOT NULL THEN '{"type":"Point","coordinates":[' ||
            CAST(geometry.lon AS VARCHAR) || ',' || CAST(geometry.lat AS VARCHAR) || ']}' END
       AS geometry_geojson, h3_index, loaded_at
FROM post_signals
"""
