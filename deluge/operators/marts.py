"""Serving rollups over events and signals.

Each rollup is a `groupBy().agg()` with built-in aggregates, so Spark runs a
partial aggregation before the shuffle and moves one row per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def _zero():
    return F.lit(0).cast("bigint")


def _sum0(c: str):
    return F.coalesce(F.sum(F.col(c)), _zero()).cast("bigint")


def by_region(unique: DataFrame) -> DataFrame:
    """Per stored country value: count, impacts (NULL as 0), mean severity, date range."""
    return (unique.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count(F.lit(1)).alias("event_count"),
        _sum0("deaths").alias("total_deaths"),
        _sum0("displaced").alias("total_displaced"),
        _sum0("affected").alias("total_affected"),
        F.avg("severity").alias("avg_severity"),
        F.min("date_start").alias("earliest_event"),
        F.max("date_start").alias("latest_event")))


def by_cell(unique: DataFrame) -> DataFrame:
    """Per stored cell: count, mean severity, deaths (NULL as 0) and date range."""
    return (unique.where(F.col("h3_index").isNotNull()).groupBy("h3_index").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.avg("severity").alias("avg_severity"),
        _sum0("deaths").alias("total_deaths"),
        F.min("date_start").alias("earliest_event"),
        F.max("date_start").alias("latest_event")))


def by_basin_year(unique: DataFrame) -> DataFrame:
    """Yearly counts per basin; the country stands in when the basin is unknown."""
    basin = F.nullif(F.trim(F.col("river_basin")), F.lit(""))
    return (unique.select(
        F.coalesce(basin, F.col("country"), F.lit("Unknown")).alias("basin"),
        F.when(basin.isNotNull(), F.lit("river_basin"))
        .when(F.col("country").isNotNull(), F.lit("country_proxy"))
        .otherwise(F.lit("unknown")).alias("basin_source"),
        F.year("date_start").alias("year"), "severity")
        .groupBy("basin", "basin_source", "year").agg(
            F.count(F.lit(1)).alias("event_count"), F.avg("severity").alias("avg_severity")))


def by_month(unique: DataFrame) -> DataFrame:
    """Per start month: count, mean severity, deaths; months without events absent."""
    return (unique.groupBy(F.trunc("date_start", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.avg("severity").alias("avg_severity"),
        _sum0("deaths").alias("total_deaths"))
        .orderBy(F.col("month").asc_nulls_last()))


def by_source(unique: DataFrame) -> DataFrame:
    """Per source: count, deaths, displaced and date range, largest first."""
    return (unique.groupBy("source").agg(
        F.count(F.lit(1)).alias("event_count"),
        _sum0("deaths").alias("total_deaths"),
        _sum0("displaced").alias("total_displaced"),
        F.min("date_start").alias("earliest_event"),
        F.max("date_start").alias("latest_event"))
        .orderBy(F.col("event_count").desc(), F.col("source").asc_nulls_first()))


def signal_day_groups(signals: DataFrame) -> DataFrame:
    """Per stored country (NULL its own group) and UTC day of creation."""
    return (signals.where(F.col("created_at").isNotNull())
            .groupBy(F.col("country").alias("_country"),
                     F.to_date("created_at").alias("signal_date"))
            .agg(F.count(F.lit(1)).alias("signal_count"),
                 F.avg("signal_confidence").alias("avg_signal_confidence"),
                 F.count_if(F.col("signal_confidence") >= 0.5).alias("high_confidence_count"),
                 F.array_sort(F.collect_set("platform")).alias("platforms"),
                 F.array_sort(F.collect_set("language")).alias("languages")))


def signals_by_country_day(signals: DataFrame) -> DataFrame:
    """Daily chatter per country. Groups are formed before labelling, so a NULL
    country and a literal 'unknown' are two rows with the same label."""
    g = signal_day_groups(signals)
    return g.select(F.coalesce(F.col("_country"), F.lit("unknown")).alias("country"),
                    "signal_date", "signal_count", "avg_signal_confidence",
                    "high_confidence_count", "platforms", "languages")


def signals_by_platform(signals: DataFrame) -> DataFrame:
    """Per platform: volume, location coverage, mean confidence and time range."""
    return (signals.groupBy("platform").agg(
        F.count(F.lit(1)).alias("signal_count"),
        F.count("country").alias("with_country"),
        F.count("h3_index").alias("with_h3"),
        F.avg("signal_confidence").alias("avg_signal_confidence"),
        F.min("created_at").alias("earliest_signal"),
        F.max("created_at").alias("latest_signal"))
        .orderBy(F.col("signal_count").desc(), F.col("platform").asc_nulls_first()))


def headline_totals(unique: DataFrame, signals: DataFrame) -> DataFrame:
    """One row: events, active sources, deaths, displaced, signals and month span."""
    ev = unique.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("source").alias("active_sources"),
        _sum0("deaths").alias("total_deaths"),
        _sum0("displaced").alias("total_displaced"),
        F.trunc(F.min("date_start"), "month").alias("first_month"),
        F.trunc(F.max("date_start"), "month").alias("last_month"),
        F.lit(1).alias("_k"))
    sig = signals.agg(F.count(F.lit(1)).alias("total_signals"), F.lit(1).alias("_k"))
    return ev.join(sig, "_k").select("total_events", "active_sources", "total_deaths",
                                     "total_displaced", "total_signals", "first_month",
                                     "last_month")


def severity_histogram(unique: DataFrame, buckets: int = 6) -> DataFrame:
    """Counts per bucket min(5, floor(severity)) over severities in [0, 10]; empty kept."""
    counted = (unique.where(F.col("severity").between(0.0, 10.0))
               .groupBy(F.least(F.floor("severity"), F.lit(buckets - 1)).cast("int")
                        .alias("bucket"))
               .agg(F.count(F.lit(1)).alias("event_count")))
    spark = unique.sparkSession
    all_buckets = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    return (all_buckets.join(counted, "bucket", "left")
            .select("bucket", F.coalesce("event_count", _zero()).alias("event_count"))
            .orderBy("bucket"))


def event_coverage(events: DataFrame) -> DataFrame:
    """Per source over stored rows: rows with a location, a cell, a severity; range."""
    return events.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("latitude").alias("with_latitude"),
        F.count("h3_index").alias("with_h3"),
        F.count("severity").alias("with_severity"),
        F.min("date_start").alias("earliest_event"),
        F.max("date_start").alias("latest_event"))


def signal_coverage(signals: DataFrame) -> DataFrame:
    """Per platform over stored signals: coverage counts, mean confidence, range."""
    return signals.groupBy("platform").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("country").alias("with_country"),
        F.count("latitude").alias("with_latitude"),
        F.count("h3_index").alias("with_h3"),
        F.avg("signal_confidence").alias("avg_signal_confidence"),
        F.min("created_at").alias("earliest_signal"),
        F.max("created_at").alias("latest_signal"))


def impact_profile(events: DataFrame) -> DataFrame:
    """Per source: rows, rows with displaced, their sum, maximum and rounded mean."""
    return events.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("displaced").alias("with_displaced"),
        F.sum("displaced").cast("bigint").alias("total_displaced"),
        F.max("displaced").alias("max_displaced"),
        F.round(F.avg(F.col("displaced").cast("decimal(38,0)")), 0).cast("bigint")
        .alias("avg_displaced"))


def id_profile(events: DataFrame, sources=("Dartmouth_FO", "Dartmouth_MasterList")) -> DataFrame:
    """Per archive vintage: least and greatest id compared as text; distinct ids."""
    return (events.where(F.col("source").isin(*sources)).groupBy("source").agg(
        F.min("source_event_id").alias("min_id"),
        F.max("source_event_id").alias("max_id"),
        F.count_distinct("source_event_id").alias("distinct_ids")))


def impact_concentration(events: DataFrame, tops=(10, 100, 1000)) -> DataFrame:
    """Share of all displaced held by the largest events.

    Only the largest max(tops) values travel to one task (a bounded top-k), the
    grand total is a separate global aggregate.
    """
    k = max(tops)
    values = events.where(F.col("displaced").isNotNull()).select("displaced")
    top = values.orderBy(F.col("displaced").desc()).limit(k)
    ranked = top.withColumn("_r", F.row_number().over(
        Window.orderBy(F.col("displaced").desc())))
    sums = ranked.agg(*[F.coalesce(F.sum(F.when(F.col("_r") <= n, F.col("displaced"))), _zero())
                        .alias(f"s{n}") for n in tops], F.lit(1).alias("_k"))
    total = values.agg(F.sum("displaced").alias("_total"), F.lit(1).alias("_k"))
    both = sums.join(total, "_k")
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("top_n"), F.col(f"s{n}").alias("s"))
                               for n in tops]))
    out = both.select(rows.alias("r"), "_total").select(
        F.col("r.top_n").cast("int").alias("top_n"),
        F.col("r.s").cast("bigint").alias("displaced_sum"),
        F.when(F.col("_total") != 0, F.round(
            F.col("r.s").cast("decimal(38,4)") * 100 / F.col("_total").cast("decimal(38,4)"), 2))
        .cast("double").alias("pct_of_total"))
    return out


def dedup_impact(events: DataFrame, unique: DataFrame) -> DataFrame:
    """Events, deaths and displaced before and after deduplication."""
    before = events.agg(F.count(F.lit(1)).alias("events_before"),
                        _sum0("deaths").alias("deaths_before"),
                        _sum0("displaced").alias("displaced_before"), F.lit(1).alias("_k"))
    after = unique.agg(F.count(F.lit(1)).alias("events_after"),
                       _sum0("deaths").alias("deaths_after"),
                       _sum0("displaced").alias("displaced_after"), F.lit(1).alias("_k"))
    return before.join(after, "_k").select(
        "events_before", "events_after", "deaths_before", "deaths_after", "displaced_before",
        "displaced_after", (F.col("events_before") - F.col("events_after")).alias("rows_removed"),
        (F.col("displaced_before") - F.col("displaced_after")).alias("displaced_removed"))


def source_overlap(events: DataFrame, a: str = "Dartmouth_FO",
                   b: str = "Dartmouth_MasterList") -> DataFrame:
    """Pairs of the two vintages on (start day, country), counted per key first so
    no pair is ever materialised: matched_pairs = sum(n_a * n_b)."""
    day = F.to_date("date_start").alias("day")
    side_a = (events.where((F.col("source") == a)).select(day, "country")
              .where(F.col("day").isNotNull() & F.col("country").isNotNull())
              .groupBy("day", "country").agg(F.count(F.lit(1)).alias("na")))
    side_b = (events.where((F.col("source") == b)).select(day, "country")
              .where(F.col("day").isNotNull() & F.col("country").isNotNull())
              .groupBy("day", "country").agg(F.count(F.lit(1)).alias("nb")))
    matched = side_a.join(side_b, ["day", "country"]).agg(
        F.coalesce(F.sum(F.col("na") * F.col("nb")), _zero()).cast("bigint").alias("matched_pairs"),
        F.count(F.lit(1)).alias("matched_keys"), F.lit(1).alias("_k"))
    sizes = events.agg(F.count_if(F.col("source") == a).alias("rows_a"),
                       F.count_if(F.col("source") == b).alias("rows_b"), F.lit(1).alias("_k"))
    return sizes.join(matched, "_k").select("rows_a", "rows_b", "matched_pairs", "matched_keys")


def vintage_compare(events: DataFrame, limit: int = 10) -> DataFrame:
    """Same-id pairs of the live and frozen vintages, largest live displaced first."""
    live = events.where(F.col("source") == "Dartmouth_MasterList").select(
        "source_event_id", F.col("id").alias("live_id"), F.col("deaths").alias("live_deaths"),
        F.col("displaced").alias("live_displaced"))
    frozen = events.where(F.col("source") == "Dartmouth_FO").select(
        "source_event_id", F.col("id").alias("frozen_id"),
        F.col("deaths").alias("frozen_deaths"), F.col("displaced").alias("frozen_displaced"))
    pairs = live.join(frozen, "source_event_id")
    return (pairs.orderBy(F.col("live_displaced").desc_nulls_last(), "source_event_id",
                          "frozen_id", "live_id").limit(limit)
            .select("source_event_id", "live_deaths", "frozen_deaths", "live_displaced",
                    "frozen_displaced"))
