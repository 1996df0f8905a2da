"""Conform each catalogue's landed payloads to the canonical event fields.

Every conformer maps a DataFrame of landed rows (`seq`, `source`, `payload`,
...) to one row per input row with the canonical fields. The payload is parsed
once; each field is a native expression over the parsed variant, so a whole
catalogue is one narrow projection with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deluge.functions import dates
from deluge.functions import payload as J
from deluge.functions.cleaning import clean_count, clean_double, clean_text, slug
from deluge.functions.spatial import hex_cell, with_hex_cell

ARCHIVE = "Dartmouth_FO"
MASTERLIST = "Dartmouth_MasterList"
ACTIVATIONS = "Copernicus_EMS"
REGISTRY = "EM-DAT"
REPORTS = "ReliefWeb"
SOURCES = (ARCHIVE, MASTERLIST, ACTIVATIONS, REGISTRY, REPORTS)

EVENT_FIELDS: tuple[tuple[str, str], ...] = (
    ("source", "string"), ("source_event_id", "string"), ("event_name", "string"),
    ("main_cause", "string"), ("date_start", "timestamp_ntz"), ("date_end", "timestamp_ntz"),
    ("country", "string"), ("river_basin", "string"), ("latitude", "double"),
    ("longitude", "double"), ("deaths", "bigint"), ("displaced", "bigint"),
    ("affected", "bigint"), ("severity", "double"), ("flood_impact_index", "double"),
    ("glide_number", "string"), ("url", "string"), ("h3_index", "string"),
)


@dataclass(frozen=True)
class CatalogueUrls:
    """Fixed links the conformers attach to events (defaults are the public sites)."""

    masterlist: str = "https://floodobservatory.colorado.edu/Archives/"
    activation_prefix: str = "https://emergency.copernicus.eu/mapping/list-of-components/"
    registry: str = "https://public.emdat.be/"


DEFAULT_URLS = CatalogueUrls()


def _parsed(df: DataFrame, source: str | None) -> DataFrame:
    rows = df if source is None else df.where(F.col("source") == source)
    return rows.select("seq", J.parse(F.col("payload")).alias("_p"))


def _canonical(source: str, fields: dict[str, Column], resolution: int = 7,
               cell: bool = False) -> list[Column]:
    out = [F.col("seq")]
    for name, dtype in EVENT_FIELDS:
        if name == "source":
            out.append(F.lit(source).alias("source"))
        elif name == "h3_index" and cell:
            out.append(hex_cell(F.col("latitude"), F.col("longitude"), resolution)
                       .alias("h3_index"))
        elif name in fields:
            out.append(fields[name].cast(dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return out


def _with_cell(df: DataFrame, resolution: int) -> DataFrame:
    return with_hex_cell(df, "latitude", "longitude", "h3_index", resolution)


def _staged(landed: DataFrame, source: str, keys: list[str],
            extra: dict[str, Column] | None = None) -> DataFrame:
    """Parse, then extract each used key once (text and truthiness) and any
    key-search results once, so the field rules only combine columns."""
    df = J.stage(_parsed(landed, source), keys)
    if extra:
        df = df.select("*", *[c.alias(n) for n, c in extra.items()])
    return df


def conform_archive(landed: DataFrame, resolution: int = 7) -> DataFrame:
    """Frozen archive: lower-case export keys first, the original headers as fallback."""
    keys = ["event_id", "ID", "event_name", "main_cause", "MainCause", "date_start", "Began",
            "date_end", "Ended", "country", "Country", "latitude", "longitude", "deaths", "Dead",
            "displaced", "Displaced", "severity", "Severity", "glide_number", "source_url"]
    df = _staged(landed, ARCHIVE, keys, {"_basin": J.basin(F.col("_p"))})
    fields = {
        "source_event_id": F.coalesce(J.s_text("event_id"), J.s_text("ID")),
        "event_name": J.s_text("event_name", "main_cause"),
        "main_cause": J.s_text("main_cause", "MainCause"),
        "date_start": dates.iso(J.pick_text("date_start", "Began")),
        "date_end": dates.iso(J.pick_text("date_end", "Ended")),
        "country": J.s_text("country", "Country"),
        "river_basin": F.col("_basin"),
        "latitude": J.s_double("latitude"),
        "longitude": J.s_double("longitude"),
        "deaths": J.s_count("deaths", "Dead"),
        "displaced": J.s_count("displaced", "Displaced"),
        "severity": J.s_double("severity", "Severity"),
        "glide_number": J.s_text("glide_number"),
        "url": J.s_text("source_url"),
    }
    return _with_cell(df.select(*_canonical(ARCHIVE, fields)), resolution)


def _short_key_id(p: Column) -> Column:
    """First truthy value under a key of at most three characters."""
    return J.first_key_text(p, lambda k: F.char_length(k) <= 3, J.is_truthy)


def conform_masterlist(landed: DataFrame, urls: CatalogueUrls = DEFAULT_URLS) -> DataFrame:
    """Live list of the archive, whose headers vary between exports."""
    p = F.col("_p")
    keys = ["ID", "Id", "#", "Main Cause", "Start Date", "Began", "End Date", "Ended", "Country",
            "Fatalities", "Dead", "Displaced", "Severity"]
    extra = {
        "_short_id": _short_key_id(p),
        "_glide": J.first_key_text(p, lambda k: F.lower(k).contains("glide")),
        "_impact": J.first_key_text(
            p, lambda k: F.lower(k).contains("impact") & F.lower(k).contains("index")),
        "_basin": J.basin(p),
    }
    df = _staged(landed, MASTERLIST, keys, extra)
    event_id = (F.when(J.staged_truthy("ID"), J.staged_text("ID"))
                .when(J.staged_truthy("Id"), J.staged_text("Id"))
                .when(J.staged_truthy("#"), J.staged_text("#"))
                .otherwise(F.col("_short_id")))
    fields = {
        "source_event_id": clean_text(event_id),
        "main_cause": J.s_text("Main Cause"),
        "date_start": dates.month_first(J.pick_text("Start Date", "Began")),
        "date_end": dates.month_first(J.pick_text("End Date", "Ended")),
        "country": J.s_text("Country"),
        "river_basin": F.col("_basin"),
        "deaths": J.s_count("Fatalities", "Dead"),
        "displaced": J.s_count("Displaced"),
        "severity": J.s_double("Severity"),
        "flood_impact_index": clean_double(F.col("_impact")),
        "glide_number": clean_text(F.col("_glide")),
        "url": F.lit(urls.masterlist),
    }
    return df.select(*_canonical(MASTERLIST, fields))


def conform_activations(landed: DataFrame, urls: CatalogueUrls = DEFAULT_URLS) -> DataFrame:
    """Emergency-mapping activations; centroids are not carried into events."""
    keys = ["Code", "code", "Title", "Event Type", "Date", "date", "Country"]
    df = _staged(landed, ACTIVATIONS, keys, {"_basin": J.basin(F.col("_p"))})
    df = df.withColumn("_code", J.s_text("Code", "code"))
    code = F.col("_code")
    fields = {
        "source_event_id": code,
        "event_name": J.s_text("Title"),
        "main_cause": J.s_text("Event Type"),
        "date_start": dates.activation_date(J.pick_text("Date", "date")),
        "country": J.s_text("Country"),
        "river_basin": F.col("_basin"),
        "url": F.when(F.coalesce(code.rlike(r"(?i)^EMSR\d"), F.lit(False)),
                      F.concat(F.lit(urls.activation_prefix), code)),
    }
    return df.select(*_canonical(ACTIVATIONS, fields))


def registry_layout(p: Column) -> Column:
    """'aggregate', 'per_event' or 'unknown' from the keys a registry payload has."""
    aggregate = (J.has_key(p, "Year") & J.has_key(p, "Country") & J.has_key(p, "ISO")
                 & J.has_key(p, "Disaster Type"))
    per_event = J.has_key(p, "DisNo.") & J.has_key(p, "Start Year")
    return (F.when(F.coalesce(aggregate, F.lit(False)), F.lit("aggregate"))
            .when(F.coalesce(per_event, F.lit(False)), F.lit("per_event"))
            .otherwise(F.lit("unknown")))


def conform_registry(landed: DataFrame, urls: CatalogueUrls = DEFAULT_URLS,
                     resolution: int = 7) -> DataFrame:
    """Disaster registry, per-event rows and yearly per-country aggregate rows.

    An aggregate row becomes one synthetic event spanning its year; one without a
    usable year is dropped. Magnitude is an area, so it is the impact index and
    never a severity.
    """
    p = F.col("_p")
    keys = ["Year", "Country", "ISO", "Disaster Type", "Disaster Subtype", "DisNo.",
            "Event Name", "River Basin", "Start Year", "Start Month", "Start Day", "End Year",
            "End Month", "End Day", "Latitude", "Longitude", "Total Deaths", "No. Homeless",
            "Total Affected", "No. Affected", "Magnitude"]
    df = _staged(landed, REGISTRY, keys, {"_layout": registry_layout(p),
                                          "_basin": J.basin(p)})
    df = df.withColumn("_year", J.s_count("Year")).withColumn(
        "_agg", F.col("_layout") == "aggregate").where(~F.col("_agg") | F.col("_year").isNotNull())
    # Each date part is cleaned once into its own column.
    parts = {"_sy": "Start Year", "_sm": "Start Month", "_sd": "Start Day", "_ey": "End Year",
             "_em": "End Month", "_ed": "End Day"}
    df = df.select("*", *[clean_count(J.staged_text(k)).alias(n) for n, k in parts.items()])
    aggregate = F.col("_agg")
    year = F.col("_year")
    kind_raw = J.pick_text("Disaster Subtype", "Disaster Type")
    place = F.upper(F.when(J.staged_truthy("ISO"), J.staged_text("ISO"))
                    .otherwise(slug(J.staged_text("Country"))))
    agg_id = F.concat_ws("-", F.lit("EMDAT-HDX"), year.cast("string"), place, slug(kind_raw))
    agg_name = F.concat(F.coalesce(kind_raw, F.lit("None")), F.lit(" events in "),
                        F.coalesce(J.staged_text("Country"), F.lit("None")),
                        F.lit(", "), year.cast("string"))
    named_basin = J.s_text("River Basin")
    fields = {
        "source_event_id": F.when(aggregate, agg_id).otherwise(J.s_text("DisNo.")),
        "event_name": F.when(aggregate, clean_text(agg_name)).otherwise(J.s_text("Event Name")),
        "main_cause": F.coalesce(J.s_text("Disaster Subtype"), J.s_text("Disaster Type")),
        "date_start": F.when(aggregate, dates.from_counts(year, F.lit(1), F.lit(1))).otherwise(
            dates.from_counts(F.col("_sy"), F.col("_sm"), F.col("_sd"))),
        "date_end": F.when(aggregate, dates.from_counts(year, F.lit(12), F.lit(31))).otherwise(
            dates.from_counts(F.col("_ey"), F.col("_em"), F.col("_ed"))),
        "country": J.s_text("Country"),
        "river_basin": F.when(F.coalesce(named_basin.rlike(r"\p{L}"), F.lit(False)),
                              named_basin).otherwise(F.col("_basin")),
        "latitude": F.when(~aggregate, J.s_double("Latitude")),
        "longitude": F.when(~aggregate, J.s_double("Longitude")),
        "deaths": J.s_count("Total Deaths"),
        "displaced": F.when(~aggregate, J.s_count("No. Homeless")),
        "affected": J.s_count("Total Affected", "No. Affected"),
        "flood_impact_index": F.when(~aggregate, J.s_double("Magnitude")),
        "url": F.lit(urls.registry),
    }
    return _with_cell(df.select(*_canonical(REGISTRY, fields)), resolution)


def conform_reports(landed: DataFrame, resolution: int = 7) -> DataFrame:
    """Humanitarian reports; every report is a flood by construction of the feed."""
    keys = ["event_id", "id", "title", "name", "date", "date_created", "date_end", "country",
            "latitude", "longitude", "glide_number", "url"]
    df = _staged(landed, REPORTS, keys, {"_basin": J.basin(F.col("_p"))})
    fields = {
        "source_event_id": J.s_text("event_id", "id"),
        "event_name": J.s_text("title", "name"),
        "main_cause": F.lit("Flood"),
        "date_start": dates.iso(J.pick_text("date", "date_created")),
        "date_end": dates.iso(J.staged_text("date_end")),
        "country": J.s_text("country"),
        "river_basin": F.col("_basin"),
        "latitude": J.s_double("latitude"),
        "longitude": J.s_double("longitude"),
        "glide_number": J.s_text("glide_number"),
        "url": J.s_text("url"),
    }
    return _with_cell(df.select(*_canonical(REPORTS, fields)), resolution)


CONFORMERS = {
    ARCHIVE: conform_archive,
    MASTERLIST: conform_masterlist,
    ACTIVATIONS: conform_activations,
    REGISTRY: conform_registry,
    REPORTS: conform_reports,
}


def hazard_filter(landed: DataFrame, hazard: str = "flood") -> DataFrame:
    """Registry rows of the wanted hazard, with the layout each row has.

    A row is kept when its Disaster Type contains `hazard` in any case; a NULL
    type drops it, but a payload without a Disaster Type key is not filtered.
    """
    p = F.col("_p")
    dtype_key = J.field(p, "Disaster Type")
    dtype = J.as_text(dtype_key)
    keep = dtype_key.isNull() | F.coalesce(F.lower(dtype).contains(hazard.lower()), F.lit(False))
    return (_parsed(landed, REGISTRY)
            .where(keep)
            .select("seq", registry_layout(p).alias("layout"), dtype.alias("disaster_type")))


_REPORT = ("struct<id:string, fields:struct<name:string, date:struct<created:string>, "
           "country:array<struct<name:string, iso3:string>>, status:string, glide:string, url:string>>")


def report_fields(item: str) -> list[Column]:
    """The flat keys that `conform_reports` reads, from a report's JSON text. Of several countries the first counts."""
    r = F.from_json(item, _REPORT)
    fields, country = r["fields"], F.get(r["fields"]["country"], F.lit(0))
    return [r["id"].alias("event_id"), fields["name"].alias("title"), fields["date"]["created"].alias("date"),
            country["name"].alias("country"), F.nullif(F.lower(country["iso3"]), F.lit("")).alias("iso3"),
            fields["status"].alias("status"), fields["glide"].alias("glide_number"), fields["url"].alias("url")]


def flatten_reports(files: DataFrame) -> DataFrame:
    """Report pages (source, file_path, content) as flat rows with the keys that `conform_reports` reads.

    One row per record, repeats included, even where its fields are missing. A page that
    is not complete JSON, such as a cut-off download, gives none.
    """
    page = F.from_json(F.col("content").cast("string"), "data string, broken string",
                       {"columnNameOfCorruptRecord": "broken"})
    pages = (files.where((F.col("source") == REPORTS) & F.col("file_path").endswith(".json"))
             .select("file_id", page.alias("page")).where("page.broken is null"))
    items = pages.select("file_id", F.posexplode(F.from_json("page.data", "array<string>")).alias("at", "item"))
    return items.select("file_id", (F.col("at") + 1).cast("bigint").alias("item_no"), *report_fields("item"))


def flatten_activations(landed: DataFrame) -> DataFrame:
    """Activation page records (payloads with a `code` key) as flat rows."""
    from deluge.functions.spatial import wkt_point

    p = F.col("_p")
    countries = F.try_variant_get(p, "$.countries", "array<struct<short_name:string>>")
    names = F.filter(F.transform(countries, lambda c: c["short_name"]),
                     lambda n: n.isNotNull() & (n != ""))
    point = wkt_point(F.try_variant_get(p, "$.centroid", "string"))
    return (_parsed(landed, ACTIVATIONS)
            .where(J.has_key(p, "code"))
            .select(
                "seq",
                F.try_variant_get(p, "$.code", "string").alias("code"),
                F.try_variant_get(p, "$.name", "string").alias("name"),
                F.try_variant_get(p, "$.category.slug", "string").alias("category_slug"),
                F.try_variant_get(p, "$.category.name", "string").alias("category_name"),
                F.nullif(F.array_join(names, ", "), F.lit("")).alias("countries"),
                point["latitude"].alias("latitude"),
                point["longitude"].alias("longitude"),
                F.try_variant_get(p, "$.activationTime", "string").alias("activation_time"),
                F.try_variant_get(p, "$.lastUpdate", "string").alias("last_update"),
                F.try_variant_get(p, "$.closed", "boolean").alias("closed"),
                F.try_variant_get(p, "$.n_aois", "bigint").alias("n_aois"),
                F.try_variant_get(p, "$.n_products", "bigint").alias("n_products"),
            ))


def wkt_points(landed: DataFrame) -> DataFrame:
    """Latitude and longitude parsed from each payload's `centroid` text."""
    from deluge.functions.spatial import wkt_point

    p = F.col("_p")
    point = wkt_point(F.try_variant_get(p, "$.centroid", "string"))
    return (_parsed(landed, None).where(J.has_key(p, "centroid"))
            .select("seq", point["latitude"].alias("latitude"),
                    point["longitude"].alias("longitude")))


def typed_archive_view(landed: DataFrame) -> DataFrame:
    """Frozen-archive payloads read by lower-case keys with strict casts.

    No aliases and no fallback; '' and missing keys are NULL, zeros stay 0. A
    value that does not convert raises an error, failing the query. The check
    runs as a filter over every row, so it fires whichever columns a caller
    reads (a projection alone would be pruned away by a count).
    """
    p = F.col("_p")

    def raw(key: str) -> Column:
        return F.nullif(J.as_text(J.field(p, key)), F.lit(""))

    def as_ts(key: str) -> Column:
        return raw(key).try_cast("timestamp").try_cast("timestamp_ntz")

    def as_num(key: str, dtype: str) -> Column:
        # Plain decimals for every number; doubles also take NaN and infinities,
        # as a SQL double does, while counts reject them.
        v = F.trim(raw(key))
        pattern = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"
        if dtype == "double":
            pattern = r"(?i)^(?:[+-]?(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|nan|[+-]?inf(?:inity)?)$"
        return F.when(v.rlike(pattern), v.try_cast(dtype))

    typed = {
        "date_start": (as_ts("date_start"), "timestamp"),
        "date_end": (as_ts("date_end"), "timestamp"),
        "latitude": (as_num("latitude", "double"), "double"),
        "longitude": (as_num("longitude", "double"), "double"),
        "deaths": (as_num("deaths", "int"), "int"),
        "displaced": (as_num("displaced", "int"), "int"),
        "severity": (as_num("severity", "double"), "double"),
    }
    failure = F.coalesce(*[
        F.when(raw(key).isNotNull() & value.isNull(),
               F.concat(F.lit(f"cannot read {key} as {dtype}: "), raw(key)))
        for key, (value, dtype) in typed.items()])
    rows = _parsed(landed, ARCHIVE)
    checked = rows.where(F.when(failure.isNotNull(), F.raise_error(failure)).isNull())
    return checked.select(
        "seq",
        F.lit(ARCHIVE).alias("source"),
        J.as_text(J.field(p, "event_id")).alias("source_event_id"),
        raw("main_cause").alias("main_cause"),
        raw("country").alias("country"),
        *[typed[k][0].alias(k) for k in ("date_start", "date_end", "latitude", "longitude",
                                         "deaths", "displaced", "severity")],
        raw("glide_number").alias("glide_number"),
        raw("source_url").alias("url"),
    )
