"""Monthly series analysis for many series at once.

Every operator takes a long table keyed by series (a country here) and month,
and runs windows partitioned by the series key. A series holds one row per
month of its span, so a window partition is bounded by the calendar (at most a
few thousand rows) however many events feed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "country"


def series_input(events: DataFrame, source: str = "Dartmouth_FO") -> DataFrame:
    """Stored events of one source with a start and a country, with their month."""
    return (events.where((F.col("source") == source) & F.col("date_start").isNotNull()
                         & F.col(KEY).isNotNull())
            .select(KEY, "date_start", "deaths", "severity",
                    F.trunc("date_start", "month").alias("month")))


def dense_months(rows: DataFrame) -> DataFrame:
    """Every month from each series' first to last, gaps with count 0 and NULL rest."""
    monthly = rows.groupBy(KEY, "month").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("bigint").alias("total_deaths"),
        F.avg("severity").alias("avg_severity"))
    spans = monthly.groupBy(KEY).agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    grid = spans.select(KEY, F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH")))
                        .alias("month"))
    return grid.join(monthly, [KEY, "month"], "left").select(
        KEY, "month", F.coalesce("event_count", F.lit(0).cast("bigint")).alias("event_count"),
        "total_deaths", "avg_severity")


def _ordered(frame_lo: int | None = None, frame_hi: int | None = None):
    w = Window.partitionBy(KEY).orderBy("month")
    if frame_lo is None:
        return w
    return w.rowsBetween(frame_lo, frame_hi)


def series_summary(dense: DataFrame) -> DataFrame:
    """Per series: span, length, mean count, peak count and the earliest peak month."""
    return dense.groupBy(KEY).agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("months"),
        F.avg("event_count").alias("mean_count"),
        F.max("event_count").alias("peak_count"),
        F.min_by("month", F.struct((-F.col("event_count")).alias("n"),
                                   F.col("month").alias("m"))).alias("peak_month"))


def year_month_matrix(rows: DataFrame) -> DataFrame:
    """Per series and year with events: counts per calendar month m01..m12, zero-filled."""
    m = F.month("date_start")
    return rows.groupBy(KEY, F.year("date_start").alias("year")).agg(
        *[F.count_if(m == i).alias(f"m{i:02d}") for i in range(1, 13)])


def seasonal_profile(dense: DataFrame) -> DataFrame:
    """Per series and calendar month: mean, quartiles, whiskers and outlier count."""
    v = F.col("event_count").cast("double")
    rows = dense.select(KEY, F.month("month").alias("calendar_month"), v.alias("v"))
    stats = rows.groupBy(KEY, "calendar_month").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean_count"),
        F.percentile("v", 0.25).alias("q1"), F.percentile("v", 0.5).alias("median"),
        F.percentile("v", 0.75).alias("q3"))
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    whiskers = rows.join(stats, [KEY, "calendar_month"]).groupBy(KEY, "calendar_month").agg(
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < lo) | (F.col("v") > hi)).alias("outlier_count"))
    return stats.join(whiskers, [KEY, "calendar_month"]).select(
        KEY, F.col("calendar_month").cast("int").alias("calendar_month"), "n", "mean_count",
        "q1", "median", "q3", "whisker_low", "whisker_high", "outlier_count")


def centered_mean(dense: DataFrame, value: str = "event_count", width: int = 12) -> DataFrame:
    """Mean over rows t-6 .. t+5 when all twelve exist, else NULL."""
    half = width // 2
    w = _ordered(-half, width - half - 1)
    return dense.select(KEY, "month", F.when(F.count(F.lit(1)).over(w) == width,
                                             F.avg(F.col(value).cast("double")).over(w))
                        .alias("value"))


def trailing_mean(monthly: DataFrame, width: int = 12) -> DataFrame:
    """Mean over this row and the width-1 rows before it; NULL until the frame is full.

    The input is a single month-level series (one row per month), so the
    unpartitioned window is bounded by the calendar.
    """
    w = Window.orderBy("month").rowsBetween(-(width - 1), 0)
    rows = monthly.where(F.col("month").isNotNull()).select("month", "event_count")
    return rows.select("month", "event_count",
                       F.when(F.count(F.lit(1)).over(w) == width,
                              F.avg(F.col("event_count").cast("double")).over(w)).alias("value"))


def _indexed(dense: DataFrame) -> DataFrame:
    w = _ordered()
    return dense.select(KEY, "month", F.col("event_count").cast("double").alias("y"),
                        (F.row_number().over(w) - 1).alias("t"),
                        F.count(F.lit(1)).over(Window.partitionBy(KEY)).alias("n"))


def decompose_classical(dense: DataFrame, period: int = 12) -> DataFrame:
    """Additive decomposition with a centred 2x12 trend extended linearly at both ends.

    trend(t) = (0.5 y(t-6) + y(t-5) + ... + y(t+5) + 0.5 y(t+6)) / 12 where all
    exist; earlier t use the least-squares line of the trend over [f, f+12), later
    t the line over [b-12, b) (f, b: first and last t with a trend). Seasonal is
    the mean detrended value per position t mod 12, centred on zero. Series
    shorter than two periods get NULL components.
    """
    half = period // 2
    x = _indexed(dense)
    w = _ordered(-half, half)
    full = (F.col("t") >= half) & (F.col("t") <= F.col("n") - 1 - half)
    raw_trend = ((F.sum("y").over(w) - 0.5 * F.lag("y", half).over(_ordered())
                  - 0.5 * F.lead("y", half).over(_ordered())) / period)
    x = x.withColumn("_trend", F.when(full, raw_trend))
    f_lo, f_hi = F.lit(half), F.lit(half + period)
    b = F.col("n") - 1 - half
    front = (F.col("t") >= f_lo) & (F.col("t") < f_hi)
    back = (F.col("t") >= b - period) & (F.col("t") < b)
    per = Window.partitionBy(KEY)
    x = x.withColumn("_fs", F.regr_slope(F.when(front, F.col("_trend")),
                                         F.when(front, F.col("t"))).over(per)) \
         .withColumn("_fi", F.regr_intercept(F.when(front, F.col("_trend")),
                                             F.when(front, F.col("t"))).over(per)) \
         .withColumn("_bs", F.regr_slope(F.when(back, F.col("_trend")),
                                         F.when(back, F.col("t"))).over(per)) \
         .withColumn("_bi", F.regr_intercept(F.when(back, F.col("_trend")),
                                             F.when(back, F.col("t"))).over(per))
    trend = (F.when(F.col("n") < 2 * period, F.lit(None).cast("double"))
             .when(F.col("t") < half, F.col("_fi") + F.col("_fs") * F.col("t"))
             .when(F.col("t") > b, F.col("_bi") + F.col("_bs") * F.col("t"))
             .otherwise(F.col("_trend")))
    x = x.withColumn("trend", trend).withColumn("_pos", F.col("t") % period)
    x = x.withColumn("_pmean", F.avg(F.col("y") - F.col("trend")).over(
        Window.partitionBy(KEY, "_pos")))
    firsts = F.when(F.col("t") < period, F.col("_pmean"))
    x = x.withColumn("seasonal", F.when(F.col("trend").isNotNull(),
                                        F.col("_pmean") - F.avg(firsts).over(per)))
    return x.select(KEY, "month", F.col("y").alias("observed"), "trend", "seasonal",
                    (F.col("y") - F.col("trend") - F.col("seasonal")).alias("residual"))


def decompose_simple(dense: DataFrame, period: int = 12) -> DataFrame:
    """Fallback decomposition: centred 12-row mean as trend, uncentred monthly means."""
    half = period // 2
    w = _ordered(-half, period - half - 1)
    x = dense.select(KEY, "month", F.col("event_count").cast("double").alias("y"))
    x = x.withColumn("trend", F.when(F.count(F.lit(1)).over(w) == period, F.avg("y").over(w)))
    x = x.withColumn("seasonal", F.avg(F.col("y") - F.col("trend")).over(
        Window.partitionBy(KEY, F.month("month"))))
    return x.select(KEY, "month", F.col("y").alias("observed"), "trend", "seasonal",
                    F.when(F.col("trend").isNotNull(),
                           F.col("y") - F.col("trend") - F.col("seasonal")).alias("residual"))


def residual_anomalies(decomposed: DataFrame, threshold: float = 2.5,
                       min_values: int = 12) -> DataFrame:
    """Months whose residual is far from its local level (rows t-12 .. t+11)."""
    w = _ordered(-12, 11)
    r = F.col("residual")
    x = decomposed.select(KEY, "month", "residual",
                          F.count(r).over(w).alias("_n"), F.avg(r).over(w).alias("_m"),
                          F.stddev_samp(r).over(w).alias("_s"))
    z = F.when((F.col("_n") >= min_values) & (F.col("_s") != 0) & r.isNotNull(),
               (r - F.col("_m")) / F.col("_s"))
    # Ranked by the reported (rounded) z, so equal scores tie and fall back to month
    # order instead of to floating-point noise.
    flagged = (x.withColumn("_z", z).where(F.abs(F.col("_z")) >= threshold)
               .withColumn("z", F.round("_z", 2)))
    rank = F.row_number().over(Window.partitionBy(KEY).orderBy(F.col("z").desc(), "month"))
    return flagged.select(KEY, "month", "residual", "z", rank.cast("int").alias("rank"))


def annual_trend(rows: DataFrame, first_year: int = 1985, last_year: int = 2019) -> DataFrame:
    """Yearly totals per series (zero-filled, clipped), their line and decade means."""
    yearly = rows.groupBy(KEY, F.year("date_start").alias("year")).agg(
        F.count(F.lit(1)).alias("total"))
    spans = yearly.groupBy(KEY).agg(
        F.greatest(F.min("year"), F.lit(first_year)).alias("lo"),
        F.least(F.max("year"), F.lit(last_year)).alias("hi")).where(F.col("lo") <= F.col("hi"))
    grid = spans.select(KEY, F.explode(F.sequence("lo", "hi")).alias("year"))
    filled = grid.join(yearly, [KEY, "year"], "left").select(
        KEY, "year", F.coalesce("total", F.lit(0)).cast("double").alias("total"))
    up = F.row_number().over(Window.partitionBy(KEY).orderBy("year"))
    down = F.row_number().over(Window.partitionBy(KEY).orderBy(F.col("year").desc()))
    ranked = filled.withColumn("_up", up).withColumn("_down", down)
    return ranked.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("years"),
        F.regr_slope("total", "year").alias("slope"),
        F.regr_intercept("total", "year").alias("intercept"),
        F.avg(F.when(F.col("_up") <= 10, F.col("total"))).alias("mean_first10"),
        F.avg(F.when(F.col("_down") <= 10, F.col("total"))).alias("mean_last10"))


def source_year_coverage(events: DataFrame, first_year: int = 1985,
                         last_year: int = 2025) -> DataFrame:
    """Events per year and source, zero-filled, with each source's first active year."""
    yr = F.year("date_start")
    rows = events.where(yr.between(first_year, last_year) & F.col("source").isNotNull())
    counts = rows.groupBy(yr.alias("year"), "source").agg(F.count(F.lit(1)).alias("event_count"))
    firsts = counts.groupBy("source").agg(F.min("year").alias("first_year"))
    grid = firsts.select("source", "first_year",
                         F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
    return grid.join(counts, ["year", "source"], "left").select(
        F.col("year").cast("int").alias("year"), "source",
        F.coalesce("event_count", F.lit(0).cast("bigint")).alias("event_count"),
        F.col("first_year").cast("int").alias("first_year"))
