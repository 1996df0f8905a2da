"""Named data-quality checks: each counts violations and removes nothing.

All row checks on a table are fused into one aggregation (one scan, partial
aggregation), the duplicate-key checks are one grouped count each, and the
orphan check is one anti join on the post key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def _bad_coords() -> Column:
    return ((F.col("latitude") < -90) | (F.col("latitude") > 90)
            | (F.col("longitude") < -180) | (F.col("longitude") > 180))


def _non_finite(c: Column) -> Column:
    return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


EVENT_ROW_CHECKS: tuple[tuple[str, Callable[[], Column]], ...] = (
    ("missing_date_start", lambda: F.col("date_start").isNull()),
    ("invalid_latitude_or_longitude", _bad_coords),
    ("invalid_geometry", lambda: F.col("geometry").isNotNull() & (
        _non_finite(F.col("geometry.lon")) | _non_finite(F.col("geometry.lat")))),
    ("missing_source", lambda: _blank("source")),
    ("missing_h3_with_coords", lambda: F.col("latitude").isNotNull()
     & F.col("longitude").isNotNull() & F.col("h3_index").isNull()),
    ("severity_out_of_range", lambda: (F.col("severity") < 0) | (F.col("severity") > 10)),
)

SIGNAL_ROW_CHECKS: tuple[tuple[str, Callable[[], Column]], ...] = (
    ("social_missing_created_at", lambda: F.col("created_at").isNull()),
    ("social_missing_platform_or_post_id", lambda: _blank("platform") | _blank("post_id")),
    ("social_invalid_latitude_or_longitude", _bad_coords),
    ("social_missing_h3_with_coords", lambda: F.col("latitude").isNotNull()
     & F.col("longitude").isNotNull() & F.col("h3_index").isNull()),
    ("social_confidence_out_of_range", lambda: (F.col("signal_confidence") < 0)
     | (F.col("signal_confidence") > 1)),
    ("social_relevance_without_keywords", lambda: (F.col("flood_relevance_score") > 0)
     & (F.col("matched_keywords").isNull() | (F.size("matched_keywords") == 0))),
)

CHECK_ORDER = (
    ("duplicate_source_event_ids", "hazard_events"),
    ("missing_date_start", "hazard_events"),
    ("invalid_latitude_or_longitude", "hazard_events"),
    ("invalid_geometry", "hazard_events"),
    ("missing_source", "hazard_events"),
    ("missing_h3_with_coords", "hazard_events"),
    ("severity_out_of_range", "hazard_events"),
    ("social_duplicate_platform_post_ids", "post_signals"),
    ("social_missing_created_at", "post_signals"),
    ("social_missing_platform_or_post_id", "post_signals"),
    ("social_invalid_latitude_or_longitude", "post_signals"),
    ("social_missing_h3_with_coords", "post_signals"),
    ("social_confidence_out_of_range", "post_signals"),
    ("social_relevance_without_keywords", "post_signals"),
    ("social_orphan_staging_signals", "post_signals"),
)


def _long(wide: DataFrame, names: list[str], table: str) -> DataFrame:
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("check"),
                                           F.col(n).cast("bigint").alias("bad")) for n in names]))
    return wide.select(stacked.alias("r")).select(
        "r.check", F.lit(table).alias("table_name"), "r.bad")


def _plans(df: DataFrame, column: Callable[[], Column]) -> bool:
    """Whether an expression can be analysed against the frame (its columns exist)."""
    try:
        df.select(column().alias("_probe")).schema
        return True
    except Exception:  # a check over a missing or mistyped column cannot run
        return False


def row_checks(df: DataFrame, checks, table: str) -> DataFrame:
    """All row checks of one table in a single aggregation, one row per check.

    A check whose expression cannot be analysed against the table is reported
    with -1 (status 'error'); the others still run.
    """
    runnable = [(name, fn) for name, fn in checks if _plans(df, fn)]
    broken = [name for name, fn in checks if (name, fn) not in runnable]
    parts = [failed_check(df.sparkSession, name, table).drop("status") for name in broken]
    if runnable:
        wide = df.agg(*[F.count_if(fn()).alias(name) for name, fn in runnable])
        parts.insert(0, _long(wide, [name for name, _ in runnable], table))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def duplicate_keys(df: DataFrame, keys: list[str], id_col: str, name: str,
                   table: str) -> DataFrame:
    """Number of keys (not rows) with a non-NULL id that occur more than once."""
    counted = (df.where(F.col(id_col).isNotNull()).groupBy(*keys).count()
               .agg(F.count_if(F.col("count") > 1).alias(name)))
    return _long(counted, [name], table)


def orphan_signals(signals: DataFrame, raw_posts: DataFrame) -> DataFrame:
    """Signals whose (platform, post_id) has no landed raw post."""
    keys = raw_posts.select("platform", "post_id").distinct()
    orphans = signals.join(keys, ["platform", "post_id"], "left_anti").agg(
        F.count(F.lit(1)).alias("social_orphan_staging_signals"))
    return _long(orphans, ["social_orphan_staging_signals"], "post_signals")


def _guarded(build: Callable[[], DataFrame], spark, name: str, table: str) -> DataFrame:
    """A check's rows, or its error row when the check cannot be planned."""
    try:
        out = build()
        out.schema
        return out
    except Exception:  # one check that cannot run must not stop the report
        return failed_check(spark, name, table).drop("status")


def quality_report(events: DataFrame, signals: DataFrame, raw_posts: DataFrame) -> DataFrame:
    """The fifteen checks with counts and status: 'ok' at 0, 'fail' above, 'error'
    with -1 for a check that cannot run."""
    spark = events.sparkSession
    parts = [
        _guarded(lambda: duplicate_keys(events, ["source", "source_event_id"], "source_event_id",
                                        "duplicate_source_event_ids", "hazard_events"),
                 spark, "duplicate_source_event_ids", "hazard_events"),
        row_checks(events, EVENT_ROW_CHECKS, "hazard_events"),
        _guarded(lambda: duplicate_keys(signals, ["platform", "post_id"], "post_id",
                                        "social_duplicate_platform_post_ids", "post_signals"),
                 spark, "social_duplicate_platform_post_ids", "post_signals"),
        row_checks(signals, SIGNAL_ROW_CHECKS, "post_signals"),
        _guarded(lambda: orphan_signals(signals, raw_posts), spark,
                 "social_orphan_staging_signals", "post_signals"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("status", status(F.col("bad")))


def status(bad: Column) -> Column:
    return (F.when(bad < 0, F.lit("error")).when(bad == 0, F.lit("ok"))
            .otherwise(F.lit("fail")))


def failed_check(spark, name: str, table: str) -> DataFrame:
    """The row reported for a check that could not run."""
    return spark.createDataFrame([(name, table, -1, "error")],
                                 "check string, table_name string, bad bigint, status string")
