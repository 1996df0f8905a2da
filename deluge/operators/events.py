"""Event admission, cross-catalogue deduplication and the keyed event merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deluge.functions.cleaning import geojson_point, make_point, strip_space
from deluge.operators.conform import ARCHIVE, MASTERLIST
from deluge.sources.sinks import write_fresh

KEYS = ["source", "source_event_id"]

EVENT_COLUMNS = (
    "id", "source", "source_event_id", "event_name", "main_cause", "date_start", "date_end",
    "country", "river_basin", "latitude", "longitude", "geometry", "deaths", "displaced",
    "affected", "severity", "flood_impact_index", "glide_number", "url", "h3_index",
    "loaded_at",
)


def event_id(source: Column, source_event_id: Column) -> Column:
    """Deterministic id of a natural key: the same key gives the same id on every run."""
    return F.md5(F.concat_ws("\u001f", source, source_event_id))


def event_rejection(df_date_start: Column, source_event_id: Column) -> Column:
    """Why an event row cannot be stored, or NULL when it can."""
    empty_id = F.coalesce(strip_space(source_event_id) == "", F.lit(True))
    return (F.when(df_date_start.isNull(), F.lit("missing_date_start"))
            .when(empty_id, F.lit("missing_id")))


def admit_events(events: DataFrame) -> DataFrame:
    """Every event row with `admitted` and the first rule it fails (`reason`)."""
    reason = event_rejection(F.col("date_start"), F.col("source_event_id"))
    return events.withColumn("reason", reason).withColumn("admitted", F.col("reason").isNull())


def register_number(source: Column, source_event_id: Column) -> Column:
    """Archive register number: the id without one leading 'DFO_' (NULL counts as '')."""
    sid = F.coalesce(source_event_id, F.lit(""))
    stripped = F.when(sid.startswith("DFO_"), sid.substr(F.lit(5), F.length(sid))).otherwise(sid)
    return F.when(source.isin(ARCHIVE, MASTERLIST), stripped)


def unique_events(events: DataFrame) -> DataFrame:
    """One row per archive register number across the two archive vintages.

    The live list wins over the frozen archive, then an id without the 'DFO_'
    prefix, then the smallest row id. Whole rows are kept, never merged. Rows of
    other sources, and archive rows with an empty register, pass through with no
    shuffle; only archive rows are ranked, partitioned by register number.
    """
    reg = register_number(F.col("source"), F.col("source_event_id"))
    tagged = events.withColumn("_reg", reg)
    ranked_part = tagged.where(F.col("_reg").isNotNull() & (F.col("_reg") != ""))
    passing = tagged.where(F.col("_reg").isNull() | (F.col("_reg") == "")).drop("_reg")
    order = Window.partitionBy("_reg").orderBy(
        F.when(F.col("source") == MASTERLIST, 0).otherwise(1),
        F.when(F.coalesce(F.col("source_event_id"), F.lit("")).startswith("DFO_"), 1).otherwise(0),
        F.col("id").asc_nulls_last(),
    )
    winners = (ranked_part.withColumn("_rn", F.row_number().over(order))
               .where(F.col("_rn") == 1).drop("_rn", "_reg"))
    return winners.unionByName(passing)


def with_geojson(events: DataFrame) -> DataFrame:
    """Replace the geometry struct with its GeoJSON text."""
    cols = [geojson_point(F.col("geometry")).alias("geometry_geojson") if c == "geometry"
            else F.col(c) for c in events.columns]
    return events.select(*cols)


def merge_events(conformed: DataFrame, stored: DataFrame, loaded_at: Column) -> DataFrame:
    """Keyed merge of conformed catalogue rows into the stored event table.

    Expects the canonical fields plus `seq` in `conformed`. A conformed row is
    admitted when it has a start date and a non-empty id; among admitted rows of
    a (source, source_event_id) key the highest `seq` wins and replaces every
    field of the stored row (NULLs included), with `loaded_at` set to the run
    time. Stored keys with no admitted row keep their latest stored row (by
    `loaded_at`), so the result has one row per key. Stored rows without an id have
    no key and all stay as they are.

    The conformed rows are written first. Winners are picked by number, and only their keys
    meet the stored table, so a table bucketed by key isn't moved.
    """
    admitted = event_rejection(F.col("date_start"), F.col("source_event_id")).isNull()
    rows = write_fresh(conformed.select(
        admitted.alias("admitted"), F.col("seq").cast("bigint").alias("seq"), F.monotonically_increasing_id().alias("row"),
        event_id(F.col("source"), F.col("source_event_id")).alias("id"), *EVENT_COLUMNS[1:11],
        make_point(F.col("latitude"), F.col("longitude")).alias("geometry"), *EVENT_COLUMNS[12:20],
        loaded_at.cast("timestamp").alias("loaded_at")), conformed.sparkSession, "conformed-events")
    winners = rows.where("admitted").groupBy(*KEYS).agg(F.max_by("row", "seq").alias("row"))
    rest = stored.select(*EVENT_COLUMNS).join(winners, KEYS, "left_anti").select(*EVENT_COLUMNS)
    latest = Window.partitionBy(*KEYS).orderBy(F.desc_nulls_last("loaded_at"))
    keyed = rest.where(F.col("source_event_id").isNotNull()).withColumn("_rank", F.row_number().over(latest)).where("_rank = 1")
    return (rows.join(winners.select("row"), "row", "left_semi").select(*EVENT_COLUMNS)
            .unionByName(keyed.select(*EVENT_COLUMNS))
            .unionByName(stored.where(F.col("source_event_id").isNull()).select(*EVENT_COLUMNS)))


def source_relabel(events: DataFrame, old: str = "GloFAS",
                   new: str = MASTERLIST) -> tuple[DataFrame, DataFrame]:
    """Rename a legacy source label; returns (relabelled events, one-row counts).

    Counts: old_before, new_before, old_after (always 0), new_after and collisions,
    the number of (new, source_event_id) keys that occur more than once afterwards.
    """
    relabelled = events.withColumn(
        "source", F.when(F.col("source") == old, F.lit(new)).otherwise(F.col("source")))
    per_key = events.groupBy("source_event_id").agg(
        F.count_if(F.col("source") == old).alias("o"), F.count_if(F.col("source") == new).alias("n"))
    counts = per_key.agg(
        F.coalesce(F.sum("o"), F.lit(0)).cast("bigint").alias("old_before"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("new_before"),
        F.lit(0).cast("bigint").alias("old_after"),
        F.coalesce(F.sum(F.col("o") + F.col("n")), F.lit(0)).cast("bigint").alias("new_after"),
        F.count_if(F.col("o") + F.col("n") > 1).alias("collisions"))
    return relabelled, counts
