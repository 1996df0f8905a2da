"""Table-level jobs: the daily catalogue refresh, publishing, logging and exports."""

from __future__ import annotations

import logging
import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deluge.operators import conform as C
from deluge.operators import events as E
from deluge.operators import marts as M
from deluge.operators import matching as X
from deluge.operators import quality as Q
from deluge.operators import social as S
from deluge.plans.social import ingest_posts
from deluge.session import lasting_dir, shared_dir
from deluge.sources import files as FS
from deluge.sources import sinks
from deluge.sources.tables import (EVENT_PAYLOADS, HAZARD_EVENTS, INGEST_RUNS, LANDED_FILES, POST_PAYLOADS,
                                   POST_SIGNALS, load)


def conform_all(landed: DataFrame, conformers: dict | None = None
                ) -> tuple[DataFrame | None, dict[str, int]]:
    """Conform every source; a source whose conformance cannot be planned is left out
    and reported with -1, the others still load. Returns (rows, status per source)."""
    conformers = conformers or C.CONFORMERS
    parts, status = [], {}
    for source, fn in conformers.items():
        try:
            part = fn(landed)
            part.schema  # analysis happens here, before any data moves
            parts.append(part)
            status[source] = 0
        except Exception:  # one bad catalogue must not stop the others
            status[source] = -1
    out = None
    for part in parts:
        out = part if out is None else out.unionByName(part)
    return out, status


def refresh_events(landed: DataFrame, stored: DataFrame, run_at: Column,
                   conformers: dict | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Conform, admit and merge landed payloads into the stored event table.

    The highest `seq` per (source, source_event_id) wins and replaces every field
    of a stored row with that key; stored keys absent from the landed rows stay as
    they are (one row per key); nothing is deleted.
    """
    conformed, status = conform_all(landed, conformers)
    return E.merge_events(conformed, stored, run_at), status


def event_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily catalogue job: the merged event table, written to a fresh folder and bucketed by key.

    The rows loaded per source are written to a table of their own and logged.
    """
    run_at = F.lit(datetime.now(timezone.utc))
    merged, status = refresh_events(load(spark, data_dir, EVENT_PAYLOADS),
                                    load(spark, data_dir, HAZARD_EVENTS), run_at)
    events = sinks.write_bucketed(merged, spark, "hazard-events", E.KEYS, out_dir=out_dir)
    counts = sinks.write_fresh(source_counts(events, status, run_at), spark, "event-counts")
    logging.getLogger("deluge").info("events loaded per source: %s", dict(counts.collect()))
    return events


def source_counts(events: DataFrame, status: dict[str, int], run_at: Column) -> DataFrame:
    """New and replaced events per source of the refresh at `run_at`, -1 for a source that failed."""
    sources = events.sparkSession.createDataFrame(list(status.items()), "source string, status bigint")
    loaded = events.where(F.col("loaded_at") == run_at).groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    rows = F.when(F.col("status") < 0, F.col("status")).otherwise(F.coalesce("n", F.lit(0)))
    return sources.join(loaded, "source", "left").select("source", rows.alias("rows"))


VIEWS = (
    "flood_events", "flood_events_unique", "flood_events_with_social_signals",
    "flood_events_by_region", "flood_events_by_h3", "flood_frequency_by_basin",
    "flood_events_by_month", "social_flood_signals", "social_signals_by_country_day",
)


def publish_views(spark: SparkSession, events: DataFrame, signals: DataFrame) -> DataFrame:
    """Register the nine serving views; returns each view with its row count."""
    unique = E.unique_events(events)
    evidence = X.event_evidence(unique, signals)
    frames = {
        "flood_events": E.with_geojson(events),
        "flood_events_unique": E.with_geojson(unique),
        "flood_events_with_social_signals": X.events_with_signals(unique, evidence),
        "flood_events_by_region": M.by_region(unique),
        "flood_events_by_h3": M.by_cell(unique),
        "flood_frequency_by_basin": M.by_basin_year(unique),
        "flood_events_by_month": M.by_month(unique),
        "social_flood_signals": signals.drop("raw_payload"),
        "social_signals_by_country_day": M.signals_by_country_day(signals),
    }
    counts = None
    for name in VIEWS:
        frames[name].createOrReplaceTempView(name)
        c = spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("view_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the serving views over the stored tables, queryable by name."""
    return publish_views(spark, load(spark, data_dir, HAZARD_EVENTS),
                         load(spark, data_dir, POST_SIGNALS))


def batch_log(event_landed: DataFrame, post_landed: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per landed batch, compared with the run log."""
    landed = (event_landed.select("batch_id", "source", "ingested_at")
              .unionByName(post_landed.select("batch_id", F.lit("bluesky").alias("source"),
                                              "ingested_at")))
    batches = landed.groupBy("batch_id").agg(
        F.min("source").alias("source"), F.count(F.lit(1)).alias("rows_ingested"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"))
    logged = runs.groupBy("batch_id").agg(
        F.max_by(F.struct("status", "rows_ingested"), F.col("started_at")).alias("_run"))
    return batches.join(logged, "batch_id", "left").select(
        "batch_id", "source", "rows_ingested", "first_ingested_at", "last_ingested_at",
        F.col("_run").isNotNull().alias("logged"),
        F.col("_run.status").alias("logged_status"),
        F.coalesce(F.col("_run.rows_ingested") == F.col("rows_ingested"), F.lit(False))
        .alias("count_matches"))


def ingestion_log(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Landed batches against the run log.

    Log rows for batches the run log lacks are appended to `log_dir`, or to a lasting
    folder under the checkpoint location, once for each batch; a failure to append
    is swallowed so it never fails the load.
    """
    runs = load(spark, data_dir, INGEST_RUNS)
    log = batch_log(load(spark, data_dir, EVENT_PAYLOADS), load(spark, data_dir, POST_PAYLOADS),
                    runs)
    new = log.where(~F.col("logged")).select(
        F.md5(F.col("batch_id")).alias("id"), "batch_id", "source",
        F.lit(None).cast("string").alias("source_url"),
        F.lit(None).cast("string").alias("file_path"),
        F.lit(None).cast("string").alias("file_checksum"), "rows_ingested",
        F.lit("success").alias("status"), F.lit(None).cast("string").alias("message"),
        F.col("first_ingested_at").alias("started_at"),
        F.col("last_ingested_at").alias("finished_at"))
    sinks.append_log(new, log_dir or lasting_dir(spark, "ingest-log"))
    return log


def snapshot_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """JSON snapshot per landed post batch and a CSV of the monthly series, at lasting paths."""
    out = out_dir or lasting_dir(spark, "snapshots")
    result = sinks.snapshot_batches(load(spark, data_dir, POST_PAYLOADS),
                                    os.path.join(out, "posts"))
    monthly = M.by_month(E.unique_events(load(spark, data_dir, HAZARD_EVENTS)))
    sinks.export_csv(monthly, os.path.join(out, "flood_events_by_month"))
    return result


def evolve_schema(old: DataFrame, current_columns: list[tuple[str, str]],
                  loaded_at: Column) -> DataFrame:
    """Bring an older snapshot to the current schema: missing columns are NULL, except
    `loaded_at`, which is filled with the given time."""
    have = set(old.columns)
    cols = []
    for name, dtype in current_columns:
        if name in have:
            cols.append(F.col(name).cast(dtype).alias(name))
        elif name == "loaded_at":
            cols.append(loaded_at.cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return old.select(*cols)


def schema_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older event and signal snapshots brought to the current schema.

    The older snapshots are the stored tables without the columns added later
    (cell, loaded_at and geometry for events; cell, geometry and loaded_at for
    signals); the result has the full current schema again.
    """
    ev = load(spark, data_dir, HAZARD_EVENTS)
    sg = load(spark, data_dir, POST_SIGNALS)
    ev_cols = [(f.name, f.dataType.simpleString()) for f in ev.schema.fields]
    sg_cols = [(f.name, f.dataType.simpleString()) for f in sg.schema.fields]
    old_ev = ev.drop("h3_index", "loaded_at", "geometry")
    old_sg = sg.drop("h3_index", "geometry", "loaded_at")
    now = F.current_timestamp()
    a = evolve_schema(old_ev, ev_cols, now).select(F.lit(HAZARD_EVENTS).alias("table_name"), "id",
                                                   "loaded_at", "h3_index")
    b = evolve_schema(old_sg, sg_cols, now).select(F.lit(POST_SIGNALS).alias("table_name"), "id",
                                                   "loaded_at", "h3_index")
    return a.unionByName(b)


def landed_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payload table from the landed catalogue files."""
    return FS.file_records(load(spark, data_dir, LANDED_FILES))


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksum manifest of the landed files."""
    return FS.file_manifest(load(spark, data_dir, LANDED_FILES))


def fallback_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the landed primaries, with seeds for sources of which some do not parse."""
    return FS.fallback_scan(load(spark, data_dir, LANDED_FILES))


def daily_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """End to end: land the searched posts, refresh events and signals, publish the views, run the checks.

    Each refreshed table is written to a fresh folder and read back before the
    views and checks use it, so they start from stored files.
    """
    out = out_dir or shared_dir(spark, "daily-run")
    run_at = F.current_timestamp()
    _, posts = ingest_posts(spark, data_dir, os.path.join(out, "landed_posts"))
    events, _ = refresh_events(load(spark, data_dir, EVENT_PAYLOADS),
                               load(spark, data_dir, HAZARD_EVENTS), run_at)
    events = sinks.write_fresh(events, spark, "events", os.path.join(out, "hazard_events"))
    raw_posts = load(spark, data_dir, POST_PAYLOADS).unionByName(posts)
    signals = S.refresh_signals(raw_posts, load(spark, data_dir, POST_SIGNALS), run_at)
    signals = sinks.write_fresh(signals, spark, "signals", os.path.join(out, "post_signals"))
    publish_views(spark, events, signals)
    report = Q.quality_report(events, signals, raw_posts)
    return sinks.write_fresh(report, spark, "quality", os.path.join(out, "quality_report"))

INGESTION_LOG_SQL = """
WITH landed AS (SELECT batch_id, source, ingested_at FROM event_payloads
                UNION ALL
                SELECT batch_id, 'bluesky', ingested_at FROM post_payloads),
b AS (SELECT batch_id, min(source) AS source, count(*) AS rows_ingested,
             min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
      FROM landed GROUP BY batch_id),
r AS (SELECT batch_id, status, rows_ingested FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY started_at DESC) AS rn
        FROM ingest_runs) WHERE rn = 1)
SELECT b.batch_id, b.source, b.rows_ingested, b.first_ingested_at, b.last_ingested_at,
       r.batch_id IS NOT NULL AS logged, r.status AS logged_status,
       coalesce(r.rows_ingested = b.rows_ingested, false) AS count_matches
FROM b LEFT JOIN r ON r.batch_id = b.batch_id
"""
