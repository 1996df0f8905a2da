"""Event-side jobs: each reads the stored tables under `data_dir` and returns a
lazy DataFrame. Nothing is collected; Spark plans the whole query at the action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deluge.operators import conform as C
from deluge.operators import events as E
from deluge.operators import marts as M
from deluge.sources import sinks
from deluge.sources.tables import EVENT_PAYLOADS, HAZARD_EVENTS, LANDED_FILES, load


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, HAZARD_EVENTS)


def _unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.unique_events(_events(spark, data_dir))


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, EVENT_PAYLOADS)


# ------------------------------------------------------------- conformance

def conform_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frozen-archive payloads as canonical events, one row per landed row."""
    return C.conform_archive(_landed(spark, data_dir))


def conform_masterlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live-list payloads as canonical events, one row per landed row."""
    return C.conform_masterlist(_landed(spark, data_dir))


def conform_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation payloads as canonical events, one row per landed row."""
    return C.conform_activations(_landed(spark, data_dir)).select(
        "seq", "source", "source_event_id", "event_name", "main_cause", "date_start",
        "date_end", "country", "river_basin", "latitude", "longitude", "url")


def conform_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry payloads (per-event and yearly aggregate rows) as canonical events."""
    return C.conform_registry(_landed(spark, data_dir)).select(
        "seq", "source", "source_event_id", "event_name", "main_cause", "date_start",
        "date_end", "country", "river_basin", "latitude", "longitude", "deaths", "displaced",
        "affected", "severity", "flood_impact_index")


def conform_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payloads as canonical events, one row per landed row."""
    return C.conform_reports(_landed(spark, data_dir)).select(
        "seq", "source", "source_event_id", "event_name", "main_cause", "date_start",
        "date_end", "country", "latitude", "longitude", "glide_number", "url")


def hazard_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flood rows of the mixed-hazard registry input, with their layout."""
    return C.hazard_filter(_landed(spark, data_dir))


def flatten_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation page records flattened to one row each."""
    return C.flatten_activations(_landed(spark, data_dir))


def flatten_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed report pages as flat report rows."""
    return C.flatten_reports(load(spark, data_dir, LANDED_FILES))


def wkt_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroid text of landed payloads parsed to coordinates."""
    return C.wkt_points(_landed(spark, data_dir))


def typed_archive_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly typed view of frozen-archive payloads; fails on unconvertible values."""
    return C.typed_archive_view(_landed(spark, data_dir))


# ------------------------------------------------------------- stored events

def unique_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events with the two archive vintages deduplicated."""
    return E.with_geojson(_unique(spark, data_dir))


def events_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored events, duplicates included, located by GeoJSON point text."""
    return E.with_geojson(_events(spark, data_dir).select(*E.EVENT_COLUMNS))


def admit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events split into admitted rows and rows lacking a start or an id.

    Rejected events are written to a table of their own with the reason.
    """
    checked = E.admit_events(_events(spark, data_dir))
    sinks.write_fresh(checked.where("not admitted").drop("admitted"), spark, "rejected-events")
    return checked.select("id", "admitted", "reason")


def source_relabel(spark: SparkSession, data_dir: str, old: str = "GloFAS",
                   new: str = C.MASTERLIST, out_dir: str | None = None) -> DataFrame:
    """Rename a legacy source label and write the relabelled table to a fresh folder
    (`out_dir`, or one under the checkpoint location); returns the counts."""
    relabelled, counts = E.source_relabel(_events(spark, data_dir), old, new)
    sinks.write_fresh(relabelled, spark, "hazard-events-relabelled", out_dir)
    return counts


# ------------------------------------------------------------- rollups

def by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: count, impacts, mean severity and date range of unique events."""
    return M.by_region(_unique(spark, data_dir))


def by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell: count, mean severity, deaths and date range of unique events."""
    return M.by_cell(_unique(spark, data_dir))


def by_basin_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly frequency per basin, country standing in for unknown basins."""
    return M.by_basin_year(_unique(spark, data_dir))


def by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count, mean severity and deaths of unique events."""
    return M.by_month(_unique(spark, data_dir))


def by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: counts, impacts and date range, largest first."""
    return M.by_source(_unique(spark, data_dir))


def severity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six severity buckets over all unique events, empty buckets kept."""
    return M.severity_histogram(_unique(spark, data_dir))


def event_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: stored rows with a location, a cell and a severity."""
    return M.event_coverage(_events(spark, data_dir))


def impact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: how many stored events report displaced people, and how many."""
    return M.impact_profile(_events(spark, data_dir))


def id_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive vintage: least and greatest id as text, distinct ids."""
    return M.id_profile(_events(spark, data_dir))


def impact_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of displaced people held by the 10, 100 and 1000 largest events."""
    return M.impact_concentration(_events(spark, data_dir))


def dedup_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What deduplication removes: events, deaths and displaced before and after."""
    events = _events(spark, data_dir)
    return M.dedup_impact(events, E.unique_events(events))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of the two archive vintages on start day and country."""
    return M.source_overlap(_events(spark, data_dir))


def vintage_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impacts of the same archive id in both vintages, largest live displaced first."""
    return M.vintage_compare(_events(spark, data_dir))


def top_displaced(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """The largest displaced values among stored events."""
    return (_events(spark, data_dir).where(F.col("displaced").isNotNull())
            .orderBy(F.col("displaced").desc(), F.col("id").asc())
            .select("id", "source", "source_event_id", "country", "date_start", "displaced")
            .limit(limit))


def top_raw_values(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Landed payloads with the largest numeric Displaced value."""
    from deluge.functions import payload as J

    p = J.parse(F.col("payload"))
    rows = _landed(spark, data_dir).select("seq", "source", J.as_text(J.field(p, "Displaced"))
                                           .alias("displaced_text"))
    numeric = rows.where(F.col("displaced_text").rlike(r"^[0-9.]+$")).withColumn(
        "displaced_value", F.col("displaced_text").try_cast("double"))
    return (numeric.where(F.col("displaced_value").isNotNull())
            .orderBy(F.col("displaced_value").desc(), "seq").limit(limit))


# ------------------------------------------------------------- results as SQL
# Plain SQL statements of what some queries return, over views named as the
# stored tables. Tests run them on DuckDB and compare with the Spark plans.

UNIQUE_EVENTS_SQL = """
WITH t AS (
  SELECT *, CASE WHEN source IN ('Dartmouth_FO', 'Dartmouth_MasterList') THEN
           CASE WHEN starts_with(coalesce(source_event_id, ''), 'DFO_')
                THEN substr(source_event_id, 5) ELSE coalesce(source_event_id, '') END
         END AS reg
  FROM hazard_events),
r AS (
  SELECT *, row_number() OVER (PARTITION BY reg ORDER BY
           CASE WHEN source = 'Dartmouth_MasterList' THEN 0 ELSE 1 END,
           CASE WHEN starts_with(coalesce(source_event_id, ''), 'DFO_') THEN 1 ELSE 0 END,
           id) AS rn
  FROM t WHERE reg IS NOT NULL AND reg <> '')
SELECT * EXCLUDE (reg, rn) FROM r WHERE rn = 1
UNION ALL
SELECT * EXCLUDE (reg) FROM t WHERE reg IS NULL OR reg = ''
"""

BY_REGION_SQL = f"""
SELECT country, count(*) AS event_count,
       CAST(coalesce(sum(deaths), 0) AS BIGINT) AS total_deaths,
       CAST(coalesce(sum(displaced), 0) AS BIGINT) AS total_displaced,
       CAST(coalesce(sum(affected), 0) AS BIGINT) AS total_affected,
       avg(severity) AS avg_severity, min(date_start) AS earliest_event,
       max(date_start) AS latest_event
FROM ({UNIQUE_EVENTS_SQL}) u WHERE country IS NOT NULL GROUP BY country
"""

BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', date_start) AS DATE) AS month, count(*) AS event_count,
       avg(severity) AS avg_severity, CAST(coalesce(sum(deaths), 0) AS BIGINT) AS total_deaths
FROM ({UNIQUE_EVENTS_SQL}) u GROUP BY 1
"""

BY_SOURCE_SQL = f"""
SELECT source, count(*) AS event_count, CAST(coalesce(sum(deaths), 0) AS BIGINT) AS total_deaths,
       CAST(coalesce(sum(displaced), 0) AS BIGINT) AS total_displaced,
       min(date_start) AS earliest_event, max(date_start) AS latest_event
FROM ({UNIQUE_EVENTS_SQL}) u GROUP BY source
"""

SEVERITY_HISTOGRAM_SQL = f"""
SELECT CAST(b.bucket AS INTEGER) AS bucket, count(u.severity) AS event_count
FROM range(6) b(bucket)
LEFT JOIN ({UNIQUE_EVENTS_SQL}) u
  ON u.severity BETWEEN 0 AND 10 AND least(5, CAST(floor(u.severity) AS BIGINT)) = b.bucket
GROUP BY b.bucket
"""

EVENT_COVERAGE_SQL = """
SELECT source, count(*) AS rows, count(latitude) AS with_latitude, count(h3_index) AS with_h3,
       count(severity) AS with_severity, min(date_start) AS earliest_event,
       max(date_start) AS latest_event
FROM hazard_events GROUP BY source
"""

ID_PROFILE_SQL = """
SELECT source, min(source_event_id) AS min_id, max(source_event_id) AS max_id,
       count(DISTINCT source_event_id) AS distinct_ids
FROM hazard_events WHERE source IN ('Dartmouth_FO', 'Dartmouth_MasterList') GROUP BY source
"""

TOP_DISPLACED_SQL = """
SELECT id, source, source_event_id, country, date_start, displaced FROM hazard_events
WHERE displaced IS NOT NULL ORDER BY displaced DESC, id LIMIT 10
"""

ADMIT_EVENTS_SQL = """
SELECT id, reason IS NULL AS admitted, reason FROM (
  SELECT id, CASE WHEN date_start IS NULL THEN 'missing_date_start'
                  WHEN coalesce(trim(source_event_id), '') = '' THEN 'missing_id' END AS reason
  FROM hazard_events)
"""

BY_CELL_SQL = f"""
SELECT h3_index, count(*) AS event_count, avg(severity) AS avg_severity,
       CAST(coalesce(sum(deaths), 0) AS BIGINT) AS total_deaths,
       min(date_start) AS earliest_event, max(date_start) AS latest_event
FROM ({UNIQUE_EVENTS_SQL}) u WHERE h3_index IS NOT NULL GROUP BY h3_index
"""

BY_BASIN_YEAR_SQL = f"""
WITH b AS (
  SELECT CASE WHEN coalesce(trim(river_basin), '') <> '' THEN trim(river_basin)
              WHEN country IS NOT NULL THEN country ELSE 'Unknown' END AS basin,
         CASE WHEN coalesce(trim(river_basin), '') <> '' THEN 'river_basin'
              WHEN country IS NOT NULL THEN 'country_proxy' ELSE 'unknown' END AS basin_source,
         CAST(year(date_start) AS INTEGER) AS year, severity
  FROM ({UNIQUE_EVENTS_SQL}) u)
SELECT basin, basin_source, year, count(*) AS event_count, avg(severity) AS avg_severity
FROM b GROUP BY basin, basin_source, year
"""

IMPACT_PROFILE_SQL = """
SELECT source, count(*) AS rows, count(displaced) AS with_displaced,
       CAST(sum(displaced) AS BIGINT) AS total_displaced, max(displaced) AS max_displaced,
       CAST(sign(avg(displaced)) * floor(abs(avg(displaced)) + 0.5) AS BIGINT) AS avg_displaced
FROM hazard_events GROUP BY source
"""

DEDUP_IMPACT_SQL = f"""
WITH b AS (SELECT count(*) AS n, coalesce(sum(deaths), 0) AS d,
                  coalesce(sum(displaced), 0) AS x FROM hazard_events),
     a AS (SELECT count(*) AS n, coalesce(sum(deaths), 0) AS d,
                  coalesce(sum(displaced), 0) AS x FROM ({UNIQUE_EVENTS_SQL}) u)
SELECT b.n AS events_before, a.n AS events_after, CAST(b.d AS BIGINT) AS deaths_before,
       CAST(a.d AS BIGINT) AS deaths_after, CAST(b.x AS BIGINT) AS displaced_before,
       CAST(a.x AS BIGINT) AS displaced_after, b.n - a.n AS rows_removed,
       CAST(b.x - a.x AS BIGINT) AS displaced_removed
FROM b, a
"""

IMPACT_CONCENTRATION_SQL = """
WITH d AS (SELECT displaced, row_number() OVER (ORDER BY displaced DESC) AS rn
           FROM hazard_events WHERE displaced IS NOT NULL),
t AS (SELECT sum(displaced) AS total FROM hazard_events),
n AS (SELECT CAST(unnest([10, 100, 1000]) AS INTEGER) AS top_n),
s AS (SELECT top_n, (SELECT coalesce(sum(displaced), 0) FROM d WHERE rn <= top_n) AS total_n
      FROM n)
SELECT top_n, CAST(total_n AS BIGINT) AS displaced_sum,
       CASE WHEN t.total <> 0 THEN
         round(CAST(100.0 * total_n / t.total AS DECIMAL(38, 12)), 2)::DOUBLE END AS pct_of_total
FROM s, t
"""

SOURCE_OVERLAP_SQL = """
WITH a AS (SELECT CAST(date_start AS DATE) AS day, country FROM hazard_events
           WHERE source = 'Dartmouth_FO'),
b AS (SELECT CAST(date_start AS DATE) AS day, country FROM hazard_events
      WHERE source = 'Dartmouth_MasterList'),
p AS (SELECT a.day, a.country FROM a JOIN b ON a.day = b.day AND a.country = b.country)
SELECT (SELECT count(*) FROM a) AS rows_a, (SELECT count(*) FROM b) AS rows_b,
       (SELECT count(*) FROM p) AS matched_pairs,
       (SELECT count(*) FROM (SELECT DISTINCT day, country FROM p)) AS matched_keys
"""

VINTAGE_COMPARE_SQL = """
SELECT l.source_event_id, l.deaths AS live_deaths, f.deaths AS frozen_deaths,
       l.displaced AS live_displaced, f.displaced AS frozen_displaced
FROM hazard_events l JOIN hazard_events f ON l.source_event_id = f.source_event_id
WHERE l.source = 'Dartmouth_MasterList' AND f.source = 'Dartmouth_FO'
ORDER BY l.displaced DESC NULLS LAST, l.source_event_id, f.id, l.id LIMIT 10
"""

TOP_RAW_VALUES_SQL = """
SELECT seq, source, v AS displaced_text, CAST(v AS DOUBLE) AS displaced_value
FROM (SELECT seq, source,
             CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.Displaced') END AS v
      FROM event_payloads)
WHERE regexp_full_match(v, '[0-9.]+') AND TRY_CAST(v AS DOUBLE) IS NOT NULL
ORDER BY CAST(v AS DOUBLE) DESC, seq LIMIT 10
"""

SOURCE_RELABEL_SQL = """
WITH r AS (SELECT CASE WHEN source = 'GloFAS' THEN 'Dartmouth_MasterList' ELSE source END AS s,
                  source_event_id FROM hazard_events)
SELECT count(*) FILTER (WHERE source = 'GloFAS') AS old_before,
       count(*) FILTER (WHERE source = 'Dartmouth_MasterList') AS new_before,
       CAST(0 AS BIGINT) AS old_after,
       count(*) FILTER (WHERE source IN ('GloFAS', 'Dartmouth_MasterList')) AS new_after,
       (SELECT count(*) FROM (SELECT source_event_id FROM r WHERE s = 'Dartmouth_MasterList'
                              GROUP BY source_event_id HAVING count(*) > 1)) AS collisions
FROM hazard_events
"""

HAZARD_FILTER_SQL = """
WITH p AS (SELECT seq, CASE WHEN json_valid(payload) THEN payload END AS j
           FROM event_payloads WHERE source = 'EM-DAT'),
k AS (SELECT seq, j,
             coalesce(json_exists(j, '$."Disaster Type"'), false) AS has_type,
             json_extract_string(j, '$."Disaster Type"') AS disaster_type,
             CASE WHEN coalesce(json_exists(j, '$.Year') AND json_exists(j, '$.Country')
                                AND json_exists(j, '$.ISO')
                                AND json_exists(j, '$."Disaster Type"'), false)
                  THEN 'aggregate'
                  WHEN coalesce(json_exists(j, '$."DisNo."')
                                AND json_exists(j, '$."Start Year"'), false)
                  THEN 'per_event' ELSE 'unknown' END AS layout
      FROM p)
SELECT seq, layout, disaster_type FROM k
WHERE NOT has_type OR coalesce(contains(lower(disaster_type), 'flood'), false)
"""

WKT_POINTS_SQL = """
WITH c AS (SELECT seq, json_extract_string(payload, '$.centroid') AS t FROM event_payloads
           WHERE json_valid(payload) AND json_exists(payload, '$.centroid')),
m AS (SELECT seq, regexp_extract(t, '^\\s*(?i:POINT)\\s*\\(\\s*([-+]?(?:\\d+\\.?\\d*|\\.\\d+))\\s+'
                                  '([-+]?(?:\\d+\\.?\\d*|\\.\\d+))\\s*\\)\\s*$', ['lon', 'lat']) AS g
      FROM c)
SELECT seq, CAST(nullif(g.lat, '') AS DOUBLE) AS latitude,
       CAST(nullif(g.lon, '') AS DOUBLE) AS longitude
FROM m
"""

# GeoJSON point text of a `geometry` struct column, as the serving tables show it.
_GEOJSON = """CASE WHEN geometry IS NOT NULL THEN '{"type":"Point","coordinates":[' ||
       CAST(geometry.lon AS VARCHAR) || ',' || CAST(geometry.lat AS VARCHAR) || ']}' END"""

UNIQUE_EVENTS_SERVED_SQL = f"""
SELECT id, source, source_event_id, event_name, main_cause, date_start, date_end, country,
       river_basin, latitude, longitude, {_GEOJSON} AS geometry_geojson, deaths, displaced,
       affected, severity, flood_impact_index, glide_number, url, h3_index, loaded_at
FROM ({UNIQUE_EVENTS_SQL}) u
"""

EVENTS_FLAT_SQL = f"""
SELECT id, source, source_event_id, event_name, main_cause, date_start, date_end, country, river_basin,
       latitude, longitude, {_GEOJSON} AS geometry_geojson, deaths, displaced, affected, severity,
       flood_impact_index, glide_number, url, h3_index, loaded_at
FROM hazard_events
"""

FLATTEN_ACTIVATIONS_SQL = """
WITH p AS (SELECT seq, payload AS j FROM event_payloads
           WHERE source = 'Copernicus_EMS' AND json_valid(payload) AND json_exists(payload, '$.code')),
f AS (SELECT seq, j,
             regexp_extract(json_extract_string(j, '$.centroid'),
                            '^\\s*(?i:POINT)\\s*\\(\\s*([-+]?(?:\\d+\\.?\\d*|\\.\\d+))\\s+'
                            '([-+]?(?:\\d+\\.?\\d*|\\.\\d+))\\s*\\)\\s*$', ['lon', 'lat']) AS g,
             list_filter(json_extract_string(j, '$.countries[*].short_name'),
                         lambda x: x IS NOT NULL AND x <> '') AS names
      FROM p)
SELECT seq, json_extract_string(j, '$.code') AS code, json_extract_string(j, '$.name') AS name,
       json_extract_string(j, '$.category.slug') AS category_slug,
       json_extract_string(j, '$.category.name') AS category_name,
       nullif(array_to_string(names, ', '), '') AS countries,
       CAST(nullif(g.lat, '') AS DOUBLE) AS latitude, CAST(nullif(g.lon, '') AS DOUBLE) AS longitude,
       json_extract_string(j, '$.activationTime') AS activation_time,
       json_extract_string(j, '$.lastUpdate') AS last_update,
       TRY_CAST(json_extract_string(j, '$.closed') AS BOOLEAN) AS closed,
       TRY_CAST(json_extract_string(j, '$.n_aois') AS BIGINT) AS n_aois,
       TRY_CAST(json_extract_string(j, '$.n_products') AS BIGINT) AS n_products
FROM f
"""
