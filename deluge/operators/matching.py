"""Pair events with the social signals near them in space and time.

A signal matches an event when it was created within [start - 1 day,
coalesce(end, start) + 3 days] and shares its cell or its lower-cased country.
Written as one join with an OR, that condition has no equality key and Spark
would fall back to a nested-loop join. Instead each event is expanded to the
fixed-width time buckets its window touches, each signal falls in exactly one
bucket, and two equi-joins run on (country, bucket) and (cell, bucket) with the
exact window as a residual filter. The cell branch drops pairs that the country
branch already holds, so the union has each pair once and needs no distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def _epoch_seconds(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp")) / F.lit(1_000_000)


def event_windows(events: DataFrame, before_days: int = 1, after_days: int = 3) -> DataFrame:
    """Event keys with the UTC window [lo, hi] in which their signals may fall."""
    start = F.col("date_start").cast("timestamp")
    end = F.coalesce(F.col("date_end"), F.col("date_start")).cast("timestamp")
    return (events.where(F.col("date_start").isNotNull()).select(
        F.col("id").alias("event_id"),
        F.lower(F.col("country")).alias("country_key"),
        F.col("h3_index").alias("cell_key"),
        (start - F.expr(f"INTERVAL {before_days} DAYS")).alias("lo"),
        (end + F.expr(f"INTERVAL {after_days} DAYS")).alias("hi"))
        .where(F.col("lo") <= F.col("hi")))


def _bucket(ts: Column, width_days: int) -> Column:
    return F.floor(_epoch_seconds(ts) / F.lit(width_days * DAY_SECONDS)).cast("bigint")


def _expanded(windows: DataFrame, width_days: int) -> DataFrame:
    return windows.withColumn("e_bucket", F.explode(F.sequence(
        _bucket(F.col("lo"), width_days), _bucket(F.col("hi"), width_days))))


def match_signals(events: DataFrame, signals: DataFrame, bucket_days: int = 7,
                  before_days: int = 1, after_days: int = 3) -> DataFrame:
    """One row per matched (event, signal) pair with which conditions held.

    Signals with confidence <= 0 (or NULL) are not matched. NULL keys never match.
    Only keys, time, confidence and platform travel through the joins.
    """
    windows = event_windows(events, before_days, after_days)
    sig = (signals.where(F.col("signal_confidence") > 0)
           .where(F.col("created_at").isNotNull())
           .select(F.col("id").alias("signal_id"), "created_at", "signal_confidence",
                   "platform", F.lower(F.col("country")).alias("s_country"),
                   F.col("h3_index").alias("s_cell"),
                   _bucket(F.col("created_at"), bucket_days).alias("bucket")))
    in_window = (F.col("created_at") >= F.col("lo")) & (F.col("created_at") <= F.col("hi"))

    by_country = (_expanded(windows.where(F.col("country_key").isNotNull()), bucket_days)
                  .join(sig.where(F.col("s_country").isNotNull()),
                        (F.col("country_key") == F.col("s_country"))
                        & (F.col("e_bucket") == F.col("bucket")))
                  .where(in_window)
                  .select("event_id", "signal_id", "created_at", "signal_confidence", "platform",
                          F.coalesce(F.col("cell_key") == F.col("s_cell"), F.lit(False))
                          .alias("by_cell"),
                          F.lit(True).alias("by_country")))
    by_cell = (_expanded(windows.where(F.col("cell_key").isNotNull()), bucket_days)
               .join(sig.where(F.col("s_cell").isNotNull()),
                     (F.col("cell_key") == F.col("s_cell"))
                     & (F.col("e_bucket") == F.col("bucket")))
               .where(in_window)
               .where(~F.coalesce(F.col("country_key") == F.col("s_country"), F.lit(False)))
               .select("event_id", "signal_id", "created_at", "signal_confidence", "platform",
                       F.lit(True).alias("by_cell"), F.lit(False).alias("by_country")))
    return by_country.unionByName(by_cell)


def _scopes(country: Column, cell: Column) -> Column:
    """The places that a row counts in: its country, its cell and, to take off what both hold, the two together."""
    scope = lambda kind, key, sign: F.when(key.isNotNull(), F.struct(
        F.concat(F.lit(kind), key).alias("scope"), F.lit(sign).alias("sign")))
    return F.array_compact(F.array(scope("country ", country, 1), scope("cell ", cell, 1),
                                   scope("both ", F.concat(country, F.lit("\u001f"), cell), -1)))


def event_evidence(events: DataFrame, signals: DataFrame, bucket_days: int = 7,
                   before_days: int = 1, after_days: int = 3) -> DataFrame:
    """Per matched event (see `match_signals`): count, first and latest time, mean confidence, platforms.

    No pairs are made. Running totals of each place's signals over time are read where an event's
    window begins and ends; what lies between is the event's. Its country and its cell are added
    up, and signals of both taken off once. Totals run within time buckets first and over the
    buckets then, so that a hot country is many small groups.
    """
    sig = signals.where((F.col("signal_confidence") > 0) & F.col("created_at").isNotNull()).select(
        F.explode(_scopes(F.lower("country"), F.col("h3_index"))).alias("s"), "platform", F.col("created_at").alias("at"),
        F.col("signal_confidence").cast("decimal(22,18)").alias("confidence"))
    sig = sig.select("s.scope", "platform", "at", "confidence", F.lit(1).alias("turn"), F.col("at").alias("seen"))
    windows = event_windows(events, before_days, after_days)
    edges = windows.select("event_id", F.explode(_scopes(F.col("country_key"), F.col("cell_key"))).alias("s"), "lo", "hi")
    edges = edges.select("event_id", "s.*", "lo", "hi").join(sig.select("scope", "platform").distinct(), "scope")
    # At equal times a window begins before the signals and ends after them.
    edges = edges.withColumn("edge", F.explode(F.array(F.struct(F.col("lo").alias("at"), F.lit(0).alias("turn")),
                                                       F.struct(F.col("hi").alias("at"), F.lit(2).alias("turn")))))
    line = sig.unionByName(edges.select("event_id", "scope", "sign", "platform", "lo", "hi", "edge.*"), allowMissingColumns=True)
    line = line.withColumn("bucket", _bucket(F.col("at"), bucket_days))
    place = ["scope", "platform"]
    there = lambda order: Window.partitionBy(*place, "bucket").orderBy(*order)
    until, since = there([F.col("at"), F.col("turn")]), there([F.desc("at"), F.desc("turn")])
    zero = F.lit(0).cast("decimal(38,18)")
    inside = line.select("*", F.count("seen").over(until).alias("n"), F.coalesce(F.sum("confidence").over(until), zero).alias("sum"),
                         F.max("seen").over(until).alias("last"), F.min("seen").over(since).alias("next")).where("event_id is not null")
    buckets = line.groupBy(*place, "bucket").agg(
        F.count("seen").alias("n"), F.coalesce(F.sum("confidence"), zero).alias("sum"), F.max("seen").alias("last"), F.min("seen").alias("next"))
    past = Window.partitionBy(*place).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy(*place).orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        F.col("scope").alias("b_scope"), F.col("platform").alias("b_platform"), F.col("bucket").alias("b_bucket"),
        F.coalesce(F.sum("n").over(past), F.lit(0)).alias("n_before"), F.coalesce(F.sum("sum").over(past), zero).alias("sum_before"),
        F.max("last").over(past).alias("last_before"), F.min("next").over(ahead).alias("next_after"))
    at_edges = inside.join(buckets, (F.col("scope") == F.col("b_scope")) & (F.col("bucket") == F.col("b_bucket"))
                           & F.col("platform").eqNullSafe(F.col("b_platform")))
    adds = (F.col("sign") > 0) == (F.col("turn") == 2)
    signed = lambda total: F.when(adds, total).otherwise(-total)
    following, latest = F.coalesce("next", "next_after"), F.coalesce("last", "last_before")
    per_platform = at_edges.groupBy("event_id", "platform").agg(
        F.sum(signed(F.col("n") + F.col("n_before"))).alias("n"), F.sum(signed(F.col("sum") + F.col("sum_before"))).alias("sum"),
        F.min(F.when((F.col("turn") == 0) & (following <= F.col("hi")), following)).alias("first"),
        F.max(F.when((F.col("turn") == 2) & (latest >= F.col("lo")), latest)).alias("last"))
    return per_platform.where("n > 0").groupBy("event_id").agg(
        F.sum("n").alias("social_signal_count"), F.min("first").alias("first_social_signal_at"),
        F.max("last").alias("latest_social_signal_at"),
        (F.sum("sum").cast("double") / F.sum("n")).alias("avg_social_signal_confidence"),
        F.array_sort(F.collect_set("platform")).alias("social_platforms"))


def events_with_signals(unique: DataFrame, evidence: DataFrame) -> DataFrame:
    """Every unique event with its evidence; unmatched events get 0 and an empty list."""
    joined = unique.join(evidence, unique["id"] == evidence["event_id"], "left")
    return joined.select(
        *[unique[c] for c in unique.columns],
        F.coalesce(F.col("social_signal_count"), F.lit(0).cast("bigint"))
        .alias("social_signal_count"),
        "first_social_signal_at", "latest_social_signal_at", "avg_social_signal_confidence",
        F.coalesce(F.col("social_platforms"), F.array().cast("array<string>"))
        .alias("social_platforms"))
