"""Deduplication, the space-time join and rollups against plain SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from deluge.operators import events as E
from deluge.operators import matching as X
from deluge.plans import alerts, analysis, events, jobs, social

EVENT_SCHEMA = ("id string, source string, source_event_id string, date_start timestamp_ntz, "
                "date_end timestamp_ntz, country string, h3_index string")


def test_unique_events_prefers_live_list(spark):
    rows = [("a", "Dartmouth_MasterList", "7"), ("b", "Dartmouth_FO", "7"),
            ("c", "Dartmouth_FO", "DFO_7"), ("d", "EM-DAT", "7"), ("e", "Dartmouth_FO", None),
            ("f", "Dartmouth_FO", "DFO_8"), ("g", "Dartmouth_FO", "8"), ("h", "EM-DAT", "7")]
    df = spark.createDataFrame(rows, "id string, source string, source_event_id string")
    kept = sorted(r["id"] for r in E.unique_events(df).collect())
    assert kept == ["a", "d", "e", "g", "h"]


def _events_and_signals(spark):
    t = dt.datetime(2024, 1, 10)
    events = spark.createDataFrame([
        ("e1", "EM-DAT", "1", t, None, "India", "c1"),
        ("e2", "EM-DAT", "2", t, t + dt.timedelta(days=40), "USA", None),
        ("e3", "EM-DAT", "3", t, None, None, "c9"),
        ("e4", "EM-DAT", "4", None, None, "India", "c1"),
    ], EVENT_SCHEMA)
    sig = [
        ("s1", "bluesky", t - dt.timedelta(days=1), 0.5, "india", "c1"),
        ("s2", "bluesky", t + dt.timedelta(days=3), 0.5, "India", None),
        ("s3", "bluesky", t + dt.timedelta(days=3, microseconds=1), 0.5, "India", "c1"),
        ("s4", "mastodon", t + dt.timedelta(days=43), 0.9, "usa", None),
        ("s5", "bluesky", t + dt.timedelta(days=2), 0.0, "India", "c1"),
        ("s6", "bluesky", t, 0.4, None, "c9"),
        ("s7", "bluesky", t, 0.4, "United States", None),
        ("s8", None, t + dt.timedelta(days=1), 0.4, None, "c1"),
    ]
    signals = spark.createDataFrame(
        [(i, p, c.replace(tzinfo=dt.timezone.utc), s, k, h) for i, p, c, s, k, h in sig],
        "id string, platform string, created_at timestamp, signal_confidence double, "
        "country string, h3_index string")
    return events, signals


def _naive_utc(ts):
    return ts if ts.tzinfo is None else ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_match_signals_equals_literal_join(spark):
    events, signals = _events_and_signals(spark)
    got = sorted((r["event_id"], r["signal_id"], r["by_cell"], r["by_country"])
                 for r in X.match_signals(events, signals).collect())
    ev, sg = events.collect(), signals.collect()
    brute = []
    for e in ev:
        if e["date_start"] is None:
            continue
        lo = e["date_start"] - dt.timedelta(days=1)
        hi = (e["date_end"] or e["date_start"]) + dt.timedelta(days=3)
        for s in sg:
            if not (s["signal_confidence"] and s["signal_confidence"] > 0):
                continue
            if not (lo <= _naive_utc(s["created_at"]) <= hi):
                continue
            cell = e["h3_index"] is not None and e["h3_index"] == s["h3_index"]
            country = (e["country"] is not None and s["country"] is not None
                       and e["country"].lower() == s["country"].lower())
            if cell or country:
                brute.append((e["id"], s["id"], cell, country))
    assert got == sorted(brute)
    assert ("e1", "s3", True, True) not in got
    for width in (1, 3, 30):
        again = sorted((r["event_id"], r["signal_id"]) for r in
                       X.match_signals(events, signals, bucket_days=width).collect())
        assert again == sorted((a, b) for a, b, _, _ in brute)


def test_match_signals_plan_has_no_nested_loop(spark):
    events, signals = _events_and_signals(spark)
    plan = X.match_signals(events, signals)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def _duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("hazard_events", "post_signals", "post_payloads", "event_payloads", "post_hits",
                 "ingest_runs"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM "
                    f"read_parquet('{os.path.join(data_dir, name + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name,query,sql", [
    ("by_region", events.by_region, events.BY_REGION_SQL),
    ("by_month", events.by_month, events.BY_MONTH_SQL),
    ("by_source", events.by_source, events.BY_SOURCE_SQL),
    ("severity_histogram", events.severity_histogram, events.SEVERITY_HISTOGRAM_SQL),
    ("event_coverage", events.event_coverage, events.EVENT_COVERAGE_SQL),
    ("id_profile", events.id_profile, events.ID_PROFILE_SQL),
    ("top_displaced", events.top_displaced, events.TOP_DISPLACED_SQL),
    ("admit_events", events.admit_events, events.ADMIT_EVENTS_SQL),
    ("by_cell", events.by_cell, events.BY_CELL_SQL),
    ("by_basin_year", events.by_basin_year, events.BY_BASIN_YEAR_SQL),
    ("impact_profile", events.impact_profile, events.IMPACT_PROFILE_SQL),
    ("dedup_impact", events.dedup_impact, events.DEDUP_IMPACT_SQL),
    ("event_evidence", social.event_evidence, social.EVENT_EVIDENCE_SQL),
    ("signal_coverage", social.signal_coverage, social.SIGNAL_COVERAGE_SQL),
    ("headline_totals", social.headline_totals, social.HEADLINE_TOTALS_SQL),
    ("impact_concentration", events.impact_concentration, events.IMPACT_CONCENTRATION_SQL),
    ("signal_funnel", social.signal_funnel, social.SIGNAL_FUNNEL_SQL),
    ("dense_months", analysis.dense_months, analysis.DENSE_MONTHS_SQL),
    ("series_summary", analysis.series_summary, analysis.SERIES_SUMMARY_SQL),
    ("year_month_matrix", analysis.year_month_matrix, analysis.YEAR_MONTH_MATRIX_SQL),
    ("source_year_coverage", analysis.source_year_coverage, analysis.SOURCE_YEAR_COVERAGE_SQL),
    ("trailing_mean", analysis.trailing_mean, analysis.TRAILING_MEAN_SQL),
    ("weakest_signals", analysis.weakest_signals, analysis.WEAKEST_SIGNALS_SQL),
    ("source_overlap", events.source_overlap, events.SOURCE_OVERLAP_SQL),
    ("vintage_compare", events.vintage_compare, events.VINTAGE_COMPARE_SQL),
    ("events_page", analysis.events_page, analysis.EVENTS_PAGE_SQL),
    ("top_regions", analysis.top_regions, analysis.TOP_REGIONS_SQL),
    ("events_in_period", analysis.events_in_period, analysis.EVENTS_IN_PERIOD_SQL),
    ("events_by_severity", analysis.events_by_severity, analysis.EVENTS_BY_SEVERITY_SQL),
    ("country_search", analysis.country_search, analysis.COUNTRY_SEARCH_SQL),
    ("basin_history", analysis.basin_history, analysis.BASIN_HISTORY_SQL),
    ("raw_post_upsert", social.raw_post_upsert, social.RAW_POST_UPSERT_SQL),
    ("events_with_signals", social.events_with_signals, social.EVENTS_WITH_SIGNALS_SQL),
    ("signals_page", analysis.signals_page, analysis.SIGNALS_PAGE_SQL),
    ("corroborated_page", analysis.corroborated_page, analysis.CORROBORATED_PAGE_SQL),
    ("centered_mean", analysis.centered_mean, analysis.CENTERED_MEAN_SQL),
    ("annual_trend", analysis.annual_trend, analysis.ANNUAL_TREND_SQL),
    ("post_time_window", social.post_time_window, social.POST_TIME_WINDOW_SQL),
    ("seasonal_profile", analysis.seasonal_profile, analysis.SEASONAL_PROFILE_SQL),
    ("signal_bursts", analysis.signal_bursts, analysis.SIGNAL_BURSTS_SQL),
    ("top_raw_values", events.top_raw_values, events.TOP_RAW_VALUES_SQL),
    ("recent_ingestion", analysis.recent_ingestion, analysis.RECENT_INGESTION_SQL),
    ("decompose_simple", analysis.decompose_simple, analysis.DECOMPOSE_SIMPLE_SQL),
    ("source_relabel", events.source_relabel, events.SOURCE_RELABEL_SQL),
    ("admit_signals", social.admit_signals, social.ADMIT_SIGNALS_SQL),
    ("ingestion_log", jobs.ingestion_log, jobs.INGESTION_LOG_SQL),
    ("hazard_filter", events.hazard_filter, events.HAZARD_FILTER_SQL),
    ("wkt_points", events.wkt_points, events.WKT_POINTS_SQL),
    ("geojson_points", social.geojson_points, social.GEOJSON_POINTS_SQL),
    ("unique_events", events.unique_events, events.UNIQUE_EVENTS_SERVED_SQL),
    ("flood_alerts", alerts.flood_alerts, alerts.FLOOD_ALERTS_SQL),
    ("social_incidents", alerts.social_incidents, alerts.SOCIAL_INCIDENTS_SQL),
    ("events_flat", events.events_flat, events.EVENTS_FLAT_SQL),
    ("signals_flat", social.signals_flat, social.SIGNALS_FLAT_SQL),
    ("flatten_activations", events.flatten_activations, events.FLATTEN_ACTIVATIONS_SQL),
    ("match_signals", social.match_signals, social.MATCH_SIGNALS_SQL),
    ("signals_by_platform", social.signals_by_platform, social.SIGNALS_BY_PLATFORM_SQL),
    ("signals_by_country_day", social.signals_by_country_day, social.SIGNALS_BY_COUNTRY_DAY_SQL),
    ("top_signal_countries", analysis.top_signal_countries, analysis.TOP_SIGNAL_COUNTRIES_SQL),
])
def test_query_matches_its_sql(spark, sf001, name, query, sql):
    got = _rows(query(spark, sf001).collect())
    want = _rows(_duck(sf001).execute(sql).fetchall())
    assert len(got) == len(want), name
    assert got == want, name


def test_quality_row_checks_match_sql(spark, sf001):
    report = {r["check"]: r["bad"] for r in analysis.quality_report(spark, sf001).collect()}
    want = _duck(sf001).execute(analysis.QUALITY_ROW_CHECKS_SQL).fetchdf().iloc[0].to_dict()
    for check, bad in want.items():
        assert report[check] == bad, check
    assert len(report) == 15


def test_quality_checks_fire_on_dirty_rows(spark):
    events = spark.createDataFrame([
        ("a", "", "1", None, 95.0, 10.0, None, 11.0),
        ("b", "X", "1", dt.datetime(2020, 1, 1), 10.0, 10.0, None, -1.0),
        ("c", "X", "1", dt.datetime(2020, 1, 1), None, None, None, 5.0),
    ], "id string, source string, source_event_id string, date_start timestamp_ntz, "
       "latitude double, longitude double, h3_index string, severity double")
    from deluge.operators import quality as Q
    events = events.withColumn("geometry", F.struct(F.col("longitude").alias("lon"),
                                                    F.col("latitude").alias("lat")))
    got = {r["check"]: r["bad"] for r in Q.row_checks(events, Q.EVENT_ROW_CHECKS, "e").collect()}
    assert got["missing_date_start"] == 1 and got["invalid_latitude_or_longitude"] == 1
    assert got["missing_source"] == 1 and got["missing_h3_with_coords"] == 2
    assert got["severity_out_of_range"] == 2
    dups = Q.duplicate_keys(events, ["source", "source_event_id"], "source_event_id", "d", "e")
    assert dups.collect()[0]["bad"] == 1


def test_decomposition_matches_numpy(spark):
    import numpy as np

    months = [dt.date(2000 + i // 12, i % 12 + 1, 1) for i in range(40)]
    y = [float((i * 7) % 5 + (i % 12 == 3) * 4) for i in range(40)]
    dense = spark.createDataFrame([("X", m, int(v)) for m, v in zip(months, y)],
                                  "country string, month date, event_count bigint")
    from deluge.operators import series as TS
    got = TS.decompose_classical(dense).orderBy("month").collect()
    n, yy = len(y), np.array(y)
    trend = np.full(n, np.nan)
    for t in range(6, n - 6):
        trend[t] = (0.5 * yy[t - 6] + yy[t - 5:t + 6].sum() + 0.5 * yy[t + 6]) / 12
    f, b = 6, n - 7
    k1, c1 = np.polyfit(np.arange(f, f + 12), trend[f:f + 12], 1)
    k2, c2 = np.polyfit(np.arange(b - 12, b), trend[b - 12:b], 1)
    trend[:f] = k1 * np.arange(f) + c1
    trend[b + 1:] = k2 * np.arange(b + 1, n) + c2
    d = yy - trend
    means = np.array([d[i::12].mean() for i in range(12)])
    seasonal = (means - means.mean())[np.arange(n) % 12]
    for t, r in enumerate(got):
        assert math.isclose(r["trend"], trend[t], abs_tol=1e-9)
        assert math.isclose(r["seasonal"], seasonal[t], abs_tol=1e-9)
        assert math.isclose(r["trend"] + r["seasonal"] + r["residual"], y[t], abs_tol=1e-9)
