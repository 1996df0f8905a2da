"""What social signals tell beyond the catalogues: unexplained chatter and candidate incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEYS = ["platform", "post_id"]


def latest_signals(signals: DataFrame) -> DataFrame:
    """One row per post: the one loaded last, then the one with the smallest id."""
    rank = Window.partitionBy(*KEYS).orderBy(F.desc_nulls_last("loaded_at"), "id")
    return signals.withColumn("_rank", F.row_number().over(rank)).where("_rank = 1").drop("_rank")


def flood_alerts(signals: DataFrame, unique: DataFrame, min_high_confidence: int = 2,
                 before_days: int = 1, after_days: int = 3) -> DataFrame:
    """Country-days with enough confident signals that no event's period explains.

    A period reaches from `before_days` before an event's start to `after_days` after its end,
    both inclusive; events without a start or a country explain nothing. Countries are compared
    in lower case. `last_event_start` is the country's latest start up to that day.
    """
    country = F.lower("country").alias("country")
    days = latest_signals(signals.select(*KEYS, "id", "loaded_at", "country", "created_at", "signal_confidence")).where(
        "country is not null and created_at is not null").groupBy(country, F.to_date("created_at").alias("signal_date")).agg(
        F.count(F.lit(1)).alias("signal_count"), F.count_if(F.col("signal_confidence") >= 0.5).alias("high_confidence_count"))
    events = unique.where("country is not null and date_start is not null").select(
        country, "date_start", F.to_date("date_start").alias("start"), F.to_date(F.coalesce("date_end", "date_start")).alias("end"))
    first, last = F.date_sub("start", before_days), F.date_add("end", after_days)
    explained = events.where(first <= last).select("country", F.explode(F.sequence(first, last)).alias("signal_date")).distinct()
    alerts = days.where(F.col("high_confidence_count") >= min_high_confidence).join(explained, ["country", "signal_date"], "left_anti")
    # Starts and alerts of a country stand on one line of days, of which there are few.
    starts = events.groupBy("country", F.col("start").alias("signal_date")).agg(F.max("date_start").alias("date_start"))
    before = Window.partitionBy("country").orderBy("signal_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return alerts.unionByName(starts, allowMissingColumns=True).withColumn(
        "last_event_start", F.max("date_start").over(before)).where("signal_count is not null").drop("date_start")


def social_incidents(signals: DataFrame, gap_hours: float = 24) -> DataFrame:
    """Runs of signals at one place with at most `gap_hours` (above 0) between neighbours.

    The place is the cell, or without one the country in lower case. Signals of one place whose
    times fall into the same stretch of `gap_hours` always belong together, so gaps are looked
    for between stretches, and a place with very many signals is no more work than others.

    `incident_confidence` weighs mean confidence (0.4), signals (0.25), authors (0.2) and platforms
    (0.15); the counts approach their full weight as they grow.
    """
    place = F.coalesce("h3_index", F.lower("country")).alias("place")
    micros, gap = F.unix_micros("created_at"), F.lit(int(gap_hours * 3_600_000_000))
    used = latest_signals(signals.select(*KEYS, "id", "loaded_at", "created_at", "signal_confidence", "h3_index", "country", "author_id_hash"))
    used = used.where("signal_confidence > 0 and created_at is not null").select(
        place, "created_at", "platform", "signal_confidence", "author_id_hash",
        F.floor((micros - F.pmod(micros, gap)) / gap).alias("stretch")).where("place is not null")
    stretches = used.groupBy("place", "stretch").agg(F.min("created_at").alias("start"), F.max("created_at").alias("end"))
    line = Window.partitionBy("place").orderBy("stretch")
    since_last = F.unix_micros("start") - F.unix_micros(F.lag("end").over(line))
    begins = stretches.withColumn("begin", F.when(since_last.isNull() | (since_last > gap), F.col("start")))
    incidents = begins.select("place", "stretch", F.last("begin", ignorenulls=True).over(line).alias("first_at"))
    counted = used.join(incidents, ["place", "stretch"]).groupBy("place", "first_at").agg(
        F.max("created_at").alias("last_at"), F.count(F.lit(1)).alias("signal_count"),
        F.count_distinct("author_id_hash").alias("author_count"), F.array_sort(F.collect_set("platform")).alias("platforms"),
        F.avg("signal_confidence").alias("avg_signal_confidence"))
    grown = lambda n, half: n / (n + half)
    return counted.withColumn("incident_confidence", 0.4 * F.least("avg_signal_confidence", F.lit(1.0))
                              + 0.25 * grown(F.col("signal_count"), 5) + 0.2 * grown(F.col("author_count"), 3)
                              + 0.15 * grown(F.size("platforms"), 1))
