"""Lookups, quality checks and series analysis over the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from deluge.operators import events as E
from deluge.operators import lookups as L
from deluge.operators import marts as M
from deluge.operators import matching as X
from deluge.operators import quality as Q
from deluge.operators import series as TS
from deluge.plans.events import (BY_BASIN_YEAR_SQL, BY_MONTH_SQL, BY_REGION_SQL,
                                 UNIQUE_EVENTS_SQL)
from deluge.plans.social import EVENTS_WITH_SIGNALS_SQL, SIGNALS_BY_COUNTRY_DAY_SQL
from deluge.session import shared_dir
from deluge.sources import sinks
from deluge.sources.tables import (HAZARD_EVENTS, INGEST_RUNS, POST_PAYLOADS, POST_SIGNALS,
                                   load)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, HAZARD_EVENTS)


def _unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.unique_events(_events(spark, data_dir))


def _signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, POST_SIGNALS)


# ------------------------------------------------------------- pages

def events_page(spark: SparkSession, data_dir: str, source: str | None = None,
                limit: int = 100, offset: int = 0) -> DataFrame:
    """A page of unique events, newest start first."""
    return L.events_page(_unique(spark, data_dir), source, limit, offset).select(
        "id", "source", "source_event_id", "event_name", "date_start", "date_end", "country",
        "deaths", "displaced", "severity", "h3_index")


def corroborated_page(spark: SparkSession, data_dir: str, country: str | None = None,
                      min_social_signals: int = 0, limit: int = 100, offset: int = 0) -> DataFrame:
    """A page of events with their social corroboration."""
    unique = _unique(spark, data_dir)
    evidence = X.event_evidence(unique, _signals(spark, data_dir))
    page = L.corroborated_page(X.events_with_signals(unique, evidence), country,
                               min_social_signals, limit, offset)
    return page.select("id", "source", "country", "date_start", "social_signal_count",
                       "first_social_signal_at", "latest_social_signal_at",
                       "avg_social_signal_confidence", "social_platforms")


def signals_page(spark: SparkSession, data_dir: str, platform: str | None = None,
                 country: str | None = None, min_confidence: float = 0.0, limit: int = 100,
                 offset: int = 0) -> DataFrame:
    """A page of signals, newest first, without the raw payload."""
    return L.signals_page(_signals(spark, data_dir), platform, country, min_confidence, limit,
                          offset).select("id", "platform", "post_id", "created_at", "text",
                                         "country", "place_name", "signal_confidence",
                                         "h3_index")


def top_regions(spark: SparkSession, data_dir: str, country: str | None = None,
                limit: int = 500) -> DataFrame:
    """Countries with the most unique events."""
    return L.top_regions(M.by_region(_unique(spark, data_dir)), country, limit)


def events_in_period(spark: SparkSession, data_dir: str, start=None, end=None,
                     limit: int = 500) -> DataFrame:
    """Unique events starting within a time range, newest first."""
    return L.events_in_period(_unique(spark, data_dir), start, end, limit).select(
        "id", "source", "source_event_id", "date_start", "date_end", "country", "severity")


def events_by_severity(spark: SparkSession, data_dir: str, min_severity: float = 0.0,
                       max_severity: float = 10.0, limit: int = 500) -> DataFrame:
    """Unique events within a severity range, most severe first."""
    return L.events_by_severity(_unique(spark, data_dir), min_severity, max_severity,
                                limit).select("id", "source", "date_start", "country", "severity")


def cell_detail(spark: SparkSession, data_dir: str, cells: list[str] | None = None) -> DataFrame:
    """Requested cells with their rollup and newest events nested."""
    unique = _unique(spark, data_dir)
    return L.cell_detail(unique, M.by_cell(unique), cells)


def basin_history(spark: SparkSession, data_dir: str, basin: str | None = None,
                  year_min: int | None = None, year_max: int | None = None) -> DataFrame:
    """Yearly frequency of matching basins within a year range."""
    return L.basin_history(M.by_basin_year(_unique(spark, data_dir)), basin, year_min, year_max)


def signal_bursts(spark: SparkSession, data_dir: str, country: str | None = None, start=None,
                  end=None, min_confidence: float = 0.0, limit: int = 500) -> DataFrame:
    """Busiest country-days of social chatter, newest day first."""
    return L.signal_bursts(M.signals_by_country_day(_signals(spark, data_dir)), country, start,
                           end, min_confidence, limit)


def top_signal_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with the most signals."""
    return L.top_signal_countries(_signals(spark, data_dir))


def weakest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen lowest-confidence signals for review."""
    return L.weakest_signals(_signals(spark, data_dir))


def country_search(spark: SparkSession, data_dir: str, q: str = "united") -> DataFrame:
    """Unique events whose country contains the search text, ignoring case."""
    return L.country_search(_unique(spark, data_dir), q)


def recent_ingestion(spark: SparkSession, data_dir: str, source: str = "bluesky") -> DataFrame:
    """A source's last runs and the last landed posts."""
    return L.recent_ingestion(load(spark, data_dir, INGEST_RUNS),
                              load(spark, data_dir, POST_PAYLOADS), source)


# ------------------------------------------------------------- quality

def quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The fifteen data-quality checks with violation counts and status.

    The report and the per-source event and per-platform signal coverage tables
    are written to fresh folders under `out_dir` (or the checkpoint location);
    the report is returned as written.
    """
    events, signals = _events(spark, data_dir), _signals(spark, data_dir)
    out = out_dir or shared_dir(spark, "quality")
    sinks.write_fresh(M.event_coverage(events), spark, "coverage",
                      os.path.join(out, "event_coverage"))
    sinks.write_fresh(M.signal_coverage(signals), spark, "coverage",
                      os.path.join(out, "signal_coverage"))
    report = Q.quality_report(events, signals, load(spark, data_dir, POST_PAYLOADS))
    return sinks.write_fresh(report, spark, "quality", os.path.join(out, "report"))


# ------------------------------------------------------------- series

def _dense(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.dense_months(TS.series_input(_events(spark, data_dir)))


def dense_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled monthly series per country."""
    return _dense(spark, data_dir)


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country series: span, length, mean, peak and peak month."""
    return TS.series_summary(_dense(spark, data_dir))


def year_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, year by calendar-month event counts."""
    return TS.year_month_matrix(TS.series_input(_events(spark, data_dir)))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and calendar month, the distribution of monthly counts."""
    return TS.seasonal_profile(_dense(spark, data_dir))


def decompose_classical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classical additive decomposition of each country's monthly counts."""
    return TS.decompose_classical(_dense(spark, data_dir))


def decompose_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback decomposition of each country's monthly counts."""
    return TS.decompose_simple(_dense(spark, data_dir))


def residual_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose decomposition residual departs strongly from its local level."""
    return TS.residual_anomalies(TS.decompose_classical(_dense(spark, data_dir)))


def annual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country yearly totals, their line and decade means."""
    return TS.annual_trend(TS.series_input(_events(spark, data_dir)))


def source_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per year and source, zero-filled, with first active years."""
    return TS.source_year_coverage(_events(spark, data_dir))


def centered_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month centred mean of each country's monthly counts."""
    return TS.centered_mean(_dense(spark, data_dir))


def trailing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-row trailing mean of the monthly series of unique events."""
    return TS.trailing_mean(M.by_month(_unique(spark, data_dir)))


# ------------------------------------------------------------- results as SQL

TOP_SIGNAL_COUNTRIES_SQL = """
SELECT coalesce(country, '(none)') AS country, count(*) AS signal_count FROM post_signals
GROUP BY 1 ORDER BY signal_count DESC, country LIMIT 10
"""

QUALITY_ROW_CHECKS_SQL = """
SELECT count(*) FILTER (WHERE date_start IS NULL) AS missing_date_start,
       count(*) FILTER (WHERE latitude < -90 OR latitude > 90 OR longitude < -180
                        OR longitude > 180) AS invalid_latitude_or_longitude,
       count(*) FILTER (WHERE source IS NULL OR source = '') AS missing_source,
       count(*) FILTER (WHERE severity < 0 OR severity > 10) AS severity_out_of_range
FROM hazard_events
"""

# Monthly series input: frozen-archive rows with a start and a country, by month.
_SERIES_MONTHS_SQL = """
SELECT country, CAST(date_trunc('month', date_start) AS DATE) AS month,
       count(*) AS n, coalesce(sum(deaths), 0) AS deaths, avg(severity) AS severity
FROM hazard_events
WHERE source = 'Dartmouth_FO' AND date_start IS NOT NULL AND country IS NOT NULL
GROUP BY 1, 2
"""

DENSE_MONTHS_SQL = f"""
WITH a AS ({_SERIES_MONTHS_SQL}),
span AS (SELECT country, min(month) AS lo, max(month) AS hi FROM a GROUP BY country),
grid AS (SELECT country, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                                     INTERVAL 1 MONTH)) AS DATE) AS month
         FROM span)
SELECT g.country, g.month, coalesce(a.n, 0) AS event_count,
       CAST(a.deaths AS BIGINT) AS total_deaths, a.severity AS avg_severity
FROM grid g LEFT JOIN a ON a.country = g.country AND a.month = g.month
"""

SERIES_SUMMARY_SQL = f"""
WITH d AS ({DENSE_MONTHS_SQL}),
p AS (SELECT country, max(event_count) AS peak FROM d GROUP BY country)
SELECT d.country, min(d.month) AS first_month, max(d.month) AS last_month,
       count(*) AS months, avg(d.event_count) AS mean_count, max(p.peak) AS peak_count,
       min(d.month) FILTER (WHERE d.event_count = p.peak) AS peak_month
FROM d JOIN p ON d.country = p.country GROUP BY d.country
"""

YEAR_MONTH_MATRIX_SQL = f"""
SELECT country, CAST(year(month) AS INTEGER) AS year,
       {", ".join(f"CAST(coalesce(sum(n) FILTER (WHERE month(month) = {m}), 0) AS BIGINT) AS m{m:02d}"
                  for m in range(1, 13))}
FROM ({_SERIES_MONTHS_SQL}) a GROUP BY country, year(month)
"""

SOURCE_YEAR_COVERAGE_SQL = """
WITH e AS (SELECT source, CAST(year(date_start) AS INTEGER) AS year FROM hazard_events
           WHERE year(date_start) BETWEEN 1985 AND 2025 AND source IS NOT NULL),
src AS (SELECT source, min(year) AS first_year FROM e GROUP BY source),
c AS (SELECT source, year, count(*) AS n FROM e GROUP BY source, year),
years AS (SELECT CAST(unnest(range(1985, 2026)) AS INTEGER) AS year)
SELECT y.year, s.source, coalesce(c.n, 0) AS event_count, s.first_year
FROM years y CROSS JOIN src s LEFT JOIN c ON c.source = s.source AND c.year = y.year
"""

TRAILING_MEAN_SQL = """
SELECT month, event_count,
       CASE WHEN count(*) OVER w = 12 THEN avg(event_count) OVER w END AS value
FROM ({by_month}) m WHERE month IS NOT NULL
WINDOW w AS (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
""".replace("{by_month}", BY_MONTH_SQL)

WEAKEST_SIGNALS_SQL = """
SELECT id, platform, signal_confidence,
       round(CAST(flood_relevance_score AS DECIMAL(38, 12)), 3)::DOUBLE AS flood_relevance_score,
       round(CAST(location_confidence AS DECIMAL(38, 12)), 3)::DOUBLE AS location_confidence,
       country, substr(text, 1, 200) AS text_preview
FROM post_signals WHERE signal_confidence IS NOT NULL
ORDER BY signal_confidence, id LIMIT 15
"""

# Lookups at their default parameters.
EVENTS_PAGE_SQL = f"""
SELECT id, source, source_event_id, event_name, date_start, date_end, country, deaths,
       displaced, severity, h3_index
FROM ({UNIQUE_EVENTS_SQL}) u ORDER BY date_start DESC NULLS LAST, id LIMIT 100
"""

TOP_REGIONS_SQL = f"""
SELECT * FROM ({BY_REGION_SQL}) r ORDER BY event_count DESC, country LIMIT 500
"""

EVENTS_IN_PERIOD_SQL = f"""
SELECT id, source, source_event_id, date_start, date_end, country, severity
FROM ({UNIQUE_EVENTS_SQL}) u WHERE date_start IS NOT NULL
ORDER BY date_start DESC, id LIMIT 500
"""

EVENTS_BY_SEVERITY_SQL = f"""
SELECT id, source, date_start, country, severity
FROM ({UNIQUE_EVENTS_SQL}) u WHERE severity BETWEEN 0 AND 10
ORDER BY severity DESC, date_start DESC NULLS LAST, id LIMIT 500
"""

COUNTRY_SEARCH_SQL = f"""
SELECT id, source, country, date_start FROM ({UNIQUE_EVENTS_SQL}) u
WHERE contains(lower(country), 'united')
"""

BASIN_HISTORY_SQL = f"SELECT * FROM ({BY_BASIN_YEAR_SQL}) b"

CORROBORATED_PAGE_SQL = """
SELECT id, source, country, date_start, social_signal_count, first_social_signal_at,
       latest_social_signal_at, avg_social_signal_confidence, social_platforms
FROM ({events_with_signals}) e
ORDER BY social_signal_count DESC, date_start DESC NULLS LAST, id LIMIT 100
""".replace("{events_with_signals}", EVENTS_WITH_SIGNALS_SQL)

CENTERED_MEAN_SQL = f"""
SELECT country, month,
       CASE WHEN count(*) OVER w = 12 THEN avg(event_count) OVER w END AS value
FROM ({DENSE_MONTHS_SQL}) d
WINDOW w AS (PARTITION BY country ORDER BY month ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)
"""

ANNUAL_TREND_SQL = f"""
WITH a AS ({_SERIES_MONTHS_SQL}),
span AS (SELECT country, greatest(min(year(month)), 1985) AS lo,
                least(max(year(month)), 2019) AS hi FROM a GROUP BY country),
years AS (SELECT country, unnest(range(lo, hi + 1)) AS year FROM span WHERE lo <= hi),
totals AS (SELECT y.country, y.year, coalesce(sum(a.n), 0) AS total,
                  row_number() OVER (PARTITION BY y.country ORDER BY y.year) AS i,
                  row_number() OVER (PARTITION BY y.country ORDER BY y.year DESC) AS j
           FROM years y LEFT JOIN a ON a.country = y.country AND year(a.month) = y.year
           GROUP BY y.country, y.year)
SELECT country, count(*) AS years,
       CASE WHEN count(*) > 1 THEN regr_slope(total, year) END AS slope,
       CASE WHEN count(*) > 1 THEN regr_intercept(total, year) END AS intercept,
       avg(total) FILTER (WHERE i <= 10) AS mean_first10,
       avg(total) FILTER (WHERE j <= 10) AS mean_last10
FROM totals GROUP BY country
"""

SIGNALS_PAGE_SQL = """
SELECT id, platform, post_id, created_at, text, country, place_name, signal_confidence, h3_index
FROM post_signals ORDER BY created_at DESC NULLS LAST, id LIMIT 100
"""

SEASONAL_PROFILE_SQL = f"""
WITH d AS (SELECT country, CAST(month(month) AS INTEGER) AS calendar_month,
                  CAST(event_count AS DOUBLE) AS v FROM ({DENSE_MONTHS_SQL}) s),
q AS (SELECT country, calendar_month, count(*) AS n, avg(v) AS mean_count,
             quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3
      FROM d GROUP BY country, calendar_month),
w AS (SELECT q.*, min(d.v) FILTER (WHERE d.v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(d.v) FILTER (WHERE d.v <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM q JOIN d USING (country, calendar_month)
      GROUP BY ALL)
SELECT w.country, w.calendar_month, w.n, w.mean_count, w.q1, w.median, w.q3, w.whisker_low,
       w.whisker_high,
       count(*) FILTER (WHERE d.v < w.whisker_low OR d.v > w.whisker_high) AS outlier_count
FROM w JOIN d USING (country, calendar_month)
GROUP BY ALL
"""

SIGNAL_BURSTS_SQL = """
SELECT * FROM ({by_country_day}) c WHERE avg_signal_confidence >= 0
ORDER BY signal_date DESC, signal_count DESC, country LIMIT 500
""".replace("{by_country_day}", SIGNALS_BY_COUNTRY_DAY_SQL)

RECENT_INGESTION_SQL = """
(SELECT 'run' AS kind, batch_id, status, rows_ingested, started_at, finished_at,
        NULL::VARCHAR AS post_id, NULL::TIMESTAMPTZ AS ingested_at, NULL::VARCHAR AS text_preview
 FROM ingest_runs WHERE source = 'bluesky'
 ORDER BY started_at DESC NULLS LAST, id LIMIT 3)
UNION ALL
(SELECT 'post', batch_id, NULL, NULL, NULL, NULL, post_id, ingested_at,
        substr(CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.text') END,
               1, 100)
 FROM post_payloads ORDER BY ingested_at DESC NULLS LAST, seq DESC LIMIT 3)
"""

DECOMPOSE_SIMPLE_SQL = f"""
WITH t AS (
  SELECT country, month, event_count AS y,
         CASE WHEN count(*) OVER w = 12 THEN avg(event_count) OVER w END AS trend
  FROM ({DENSE_MONTHS_SQL}) d
  WINDOW w AS (PARTITION BY country ORDER BY month ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)),
s AS (SELECT country, month(month) AS cm, avg(y - trend) AS seasonal FROM t
      WHERE trend IS NOT NULL GROUP BY 1, 2)
SELECT t.country, t.month, CAST(t.y AS DOUBLE) AS observed, t.trend, s.seasonal,
       t.y - t.trend - s.seasonal AS residual
FROM t LEFT JOIN s ON s.country = t.country AND s.cm = month(t.month)
"""
