"""Parameterised lookups and pages over the serving tables.

Filters are optional; an unset filter is simply not applied. Ordered pages
end in the table key so every page is deterministic; a global order with a
limit plans as a top-k (`TakeOrderedAndProject`), not a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _check_range(name: str, value, lo, hi) -> None:
    if value is None or value < lo or (hi is not None and value > hi):
        raise ValueError(f"{name} must be between {lo} and {hi}, got {value!r}")


def _page(df: DataFrame, order: list[Column], limit: int, offset: int, max_limit: int) -> DataFrame:
    _check_range("limit", limit, 1, max_limit)
    _check_range("offset", offset, 0, None)
    ordered = df.orderBy(*order)
    if offset:
        return ordered.offset(offset).limit(limit)
    return ordered.limit(limit)


def _like(c: Column, pattern: str | None) -> Column | None:
    """Case-insensitive LIKE with the caller's own wildcards; None means no filter."""
    if pattern is None:
        return None
    return c.ilike(pattern)


def events_page(unique: DataFrame, source: str | None = None, limit: int = 100,
                offset: int = 0) -> DataFrame:
    """Unique events of one source (or all), newest start first."""
    rows = unique if not source else unique.where(F.col("source") == source)
    return _page(rows, [F.col("date_start").desc_nulls_last(), F.col("id").asc()], limit, offset,
                 1000)


def corroborated_page(events: DataFrame, country: str | None = None,
                      min_social_signals: int = 0, limit: int = 100, offset: int = 0) -> DataFrame:
    """Events with corroboration by country pattern and minimum signal count."""
    _check_range("min_social_signals", min_social_signals, 0, None)
    rows = events.where(F.col("social_signal_count") >= min_social_signals)
    cond = _like(F.col("country"), country)
    if cond is not None:
        rows = rows.where(cond)
    return _page(rows, [F.col("social_signal_count").desc(), F.col("date_start").desc_nulls_last(),
                        F.col("id").asc()], limit, offset, 1000)


def signals_page(signals: DataFrame, platform: str | None = None, country: str | None = None,
                 min_confidence: float = 0.0, limit: int = 100, offset: int = 0) -> DataFrame:
    """Signals by exact platform, country pattern and confidence floor, newest first."""
    _check_range("min_confidence", min_confidence, 0.0, 1.0)
    rows = signals.where(F.coalesce(F.col("signal_confidence"), F.lit(0.0)) >= min_confidence)
    if platform is not None:
        rows = rows.where(F.col("platform") == platform)
    cond = _like(F.col("country"), country)
    if cond is not None:
        rows = rows.where(cond)
    return _page(rows, [F.col("created_at").desc_nulls_last(), F.col("id").asc()], limit, offset,
                 1000)


def top_regions(regions: DataFrame, country: str | None = None, limit: int = 500) -> DataFrame:
    """Countries with the most unique events; an empty pattern means all."""
    rows = regions
    if country:
        rows = rows.where(F.col("country").ilike(country))
    return _page(rows, [F.col("event_count").desc(), F.col("country").asc()], limit, 0, 5000)


def events_in_period(unique: DataFrame, start=None, end=None, limit: int = 500) -> DataFrame:
    """Unique events whose start is in [start, end], newest first."""
    rows = unique.where(F.col("date_start").isNotNull())
    if start is not None:
        rows = rows.where(F.col("date_start") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        rows = rows.where(F.col("date_start") <= F.lit(end).cast("timestamp_ntz"))
    return _page(rows, [F.col("date_start").desc(), F.col("id").asc()], limit, 0, 5000)


def events_by_severity(unique: DataFrame, min_severity: float = 0.0, max_severity: float = 10.0,
                       limit: int = 500) -> DataFrame:
    """Unique events with severity in [min, max], most severe first."""
    _check_range("min_severity", min_severity, 0.0, None)
    _check_range("max_severity", max_severity, 0.0, None)
    if min_severity > max_severity:
        raise ValueError("min_severity must not exceed max_severity")
    rows = unique.where(F.col("severity").between(float(min_severity), float(max_severity)))
    return _page(rows, [F.col("severity").desc(), F.col("date_start").desc_nulls_last(),
                        F.col("id").asc()], limit, 0, 5000)


def cell_detail(unique: DataFrame, cells_rollup: DataFrame, cells: list[str] | None = None,
                per_cell: int = 200) -> DataFrame:
    """Requested cells with their rollup and their newest events nested.

    The per-cell cap is applied with a ranked window filter, which Spark runs as a
    group limit inside each map task, so a busy cell never moves more than
    `per_cell` rows per task through the shuffle.
    """
    spark = unique.sparkSession
    if cells is None:
        wanted = unique.where(F.col("h3_index").isNotNull()).select("h3_index").distinct()
    else:
        for c in cells:
            if c is None or len(c) < 3:
                raise ValueError(f"cell ids need at least 3 characters, got {c!r}")
        wanted = spark.createDataFrame([(c,) for c in dict.fromkeys(cells)], "h3_index string")
    order = Window.partitionBy("h3_index").orderBy(F.col("date_start").desc_nulls_last(),
                                                   F.col("id").asc())
    newest = (unique.where(F.col("h3_index").isNotNull())
              .withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= per_cell))
    item = F.struct("id", "source", "source_event_id", "date_start", "country", "severity")
    sort_key = F.struct(F.col("date_start").isNull().alias("a"),
                        (-F.unix_micros(F.col("date_start").cast("timestamp"))).alias("b"),
                        F.col("id").alias("c"), item.alias("ev"))
    nested = newest.groupBy("h3_index").agg(
        F.transform(F.sort_array(F.collect_list(sort_key)), lambda s: s["ev"]).alias("events"))
    empty = F.array().cast("array<struct<id:string,source:string,source_event_id:string,"
                           "date_start:timestamp_ntz,country:string,severity:double>>")
    return (wanted.join(cells_rollup, "h3_index", "left").join(nested, "h3_index", "left")
            .select("h3_index", F.coalesce("event_count", F.lit(0).cast("bigint"))
                    .alias("event_count"), "avg_severity", "total_deaths",
                    F.coalesce("events", empty).alias("events")))


def basin_history(basins: DataFrame, basin: str | None = None, year_min: int | None = None,
                  year_max: int | None = None) -> DataFrame:
    """Yearly basin frequency by basin pattern and inclusive year bounds (1900-2100)."""
    for name, v in (("year_min", year_min), ("year_max", year_max)):
        if v is not None:
            _check_range(name, v, 1900, 2100)
    rows = basins
    cond = _like(F.col("basin"), basin)
    if cond is not None:
        rows = rows.where(cond)
    if year_min is not None:
        rows = rows.where(F.col("year") >= year_min)
    if year_max is not None:
        rows = rows.where(F.col("year") <= year_max)
    return rows.orderBy(F.col("basin").asc(), F.col("year").asc_nulls_first(),
                        F.col("basin_source").asc())


def signal_bursts(country_days: DataFrame, country: str | None = None, start=None, end=None,
                  min_confidence: float = 0.0, limit: int = 500) -> DataFrame:
    """Country-days with a floor on mean confidence, newest day first."""
    _check_range("min_confidence", min_confidence, 0.0, 1.0)
    rows = country_days.where(F.col("avg_signal_confidence") >= min_confidence)
    cond = _like(F.col("country"), country)
    if cond is not None:
        rows = rows.where(cond)
    if start is not None:
        rows = rows.where(F.col("signal_date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("signal_date") <= F.lit(end).cast("date"))
    return _page(rows, [F.col("signal_date").desc(), F.col("signal_count").desc(),
                        F.col("country").asc()], limit, 0, 5000)


def top_signal_countries(signals: DataFrame, limit: int = 10) -> DataFrame:
    """Countries with the most signals; NULL shown as '(none)' and grouped with it."""
    label = F.coalesce(F.col("country"), F.lit("(none)"))
    return (signals.groupBy(label.alias("country")).agg(F.count(F.lit(1)).alias("signal_count"))
            .orderBy(F.col("signal_count").desc(), F.col("country").asc()).limit(limit))


def weakest_signals(signals: DataFrame, limit: int = 15, preview: int = 200) -> DataFrame:
    """The lowest-confidence signals for review, scores to three places."""
    return (signals.where(F.col("signal_confidence").isNotNull())
            .orderBy(F.col("signal_confidence").asc(), F.col("id").asc()).limit(limit)
            .select("id", "platform", "signal_confidence",
                    F.round("flood_relevance_score", 3).alias("flood_relevance_score"),
                    F.round("location_confidence", 3).alias("location_confidence"),
                    "country", F.substring("text", 1, preview).alias("text_preview")))


def country_search(unique: DataFrame, q: str) -> DataFrame:
    """Unique events whose country contains `q`, ignoring case."""
    return (unique.where(F.instr(F.lower(F.col("country")), q.lower()) > 0)
            .select("id", "source", "country", "date_start"))


def recent_ingestion(runs: DataFrame, posts: DataFrame, source: str = "bluesky",
                     n: int = 3, preview: int = 100) -> DataFrame:
    """A source's latest runs and the latest landed posts, in one table."""
    last_runs = (runs.where(F.col("source") == source)
                 .orderBy(F.col("started_at").desc_nulls_last(), F.col("id").asc()).limit(n)
                 .select(F.lit("run").alias("kind"), "batch_id", "status", "rows_ingested",
                         "started_at", "finished_at",
                         F.lit(None).cast("string").alias("post_id"),
                         F.lit(None).cast("timestamp").alias("ingested_at"),
                         F.lit(None).cast("string").alias("text_preview")))
    text = F.try_variant_get(F.try_parse_json(F.col("payload")), "$.text", "string")
    last_posts = (posts.orderBy(F.col("ingested_at").desc_nulls_last(), F.col("seq").desc())
                  .limit(n)
                  .select(F.lit("post").alias("kind"), "batch_id",
                          F.lit(None).cast("string").alias("status"),
                          F.lit(None).cast("bigint").alias("rows_ingested"),
                          F.lit(None).cast("timestamp").alias("started_at"),
                          F.lit(None).cast("timestamp").alias("finished_at"),
                          "post_id", "ingested_at",
                          F.substring(text, 1, preview).alias("text_preview")))
    return last_runs.unionByName(last_posts)
