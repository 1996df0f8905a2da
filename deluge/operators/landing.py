"""Landed catalogue files as raw payload rows, source by source.

Each source's records get the keys that its conformer reads, and keep the record as it was
scanned beside them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deluge.functions.strict_json import object_of, plain_number, quoted, strict
from deluge.operators.conform import ACTIVATIONS, ARCHIVE, MASTERLIST, REGISTRY, REPORTS, report_fields
from deluge.sources.files import page_items
from deluge.sources.shapefiles import shapefile_attribute_scan
from deluge.sources.workbooks import workbook_scan

ARCHIVE_PAGES = "https://floods-archive.example.org/Events/"
HAZARD = "flood"


def archive_fields(payload: str, pages: str = ARCHIVE_PAGES) -> list[Column]:
    """The archive's fields under the names that `conform_archive` reads; its own are cut to ten characters."""
    field = lambda name, kind="string": F.try_variant_get(F.try_parse_json(payload), f"$.{name}", kind)
    number, cause = field("Register__", "bigint"), field("Main_cause")
    page = F.concat(F.lit(pages), number.cast("string"), F.lit("/"), number.cast("string"), F.lit(".html"))
    columns = {
        "ID": number, "Began": field("Began").try_cast("date"), "Ended": field("Ended").try_cast("date"),
        "Country": field("Country__c"), "MainCause": cause, "Dead": field("Dead", "bigint"),
        "Displaced": field("Displaced", "bigint"), "Severity": field("Severity__", "double"),
        "latitude": field("Centroid_Y", "double"), "longitude": field("Centroid_X", "double"),
        "glide_number": F.nullif(field("Glide__"), F.lit("")),
        "event_name": F.coalesce(F.nullif(field("Detailed_L"), F.lit("")), cause), "source_url": page,
        "magnitude": field("Magnitude", "double"), "duration_days": field("Duration_i", "bigint"),
        "affected_sq_km": field("Affected_s", "double"), "other_countries": field("Other")}
    return [value.alias(name) for name, value in columns.items()]


def flatten_archive(files: DataFrame, pages: str = ARCHIVE_PAGES) -> DataFrame:
    """Attribute rows of zipped shapefiles (file_id, file_path, content) with the names that `conform_archive` reads.

    Returns file_id, row_no and the fields. Values stay as scanned, zeros and empty texts
    too, but an empty glide number is NULL and an empty name is the main cause. Each event's
    page is under `pages`.
    """
    rows = shapefile_attribute_scan(files.where(F.col("file_path").endswith(".zip")).select("file_id", "content"))
    return rows.where("failure is null").select("file_id", "row_no", *archive_fields("payload", pages))


def _as_object(rows: DataFrame, **more: Column) -> Column:
    """The columns of `rows` as one JSON object, with some more values that are JSON already."""
    values = {}
    for field in rows.schema.fields:
        kind, value = field.dataType.simpleString(), F.col(field.name)
        values[field.name] = plain_number(value) if kind in ("bigint", "double") else quoted(value.cast("string"))
    return object_of(**values, **more)


def _archive(files: DataFrame) -> DataFrame:
    rows = shapefile_attribute_scan(files).select("file_path", "source_url", "failure", "payload")
    named = rows.select(F.col("payload").alias("_raw"), "failure", F.col("file_path").alias("path"),
                        F.col("source_url").alias("link"), *archive_fields("payload"))
    fields = named.drop("_raw", "failure", "path", "link")
    return named.select(F.col("path").alias("file_path"), F.col("link").alias("source_url"),
                        F.when(F.col("_raw").isNotNull(), _as_object(fields, _raw=F.col("_raw"))).alias("payload"), "failure")


def _workbook(files: DataFrame, keep: Column | None = None) -> DataFrame:
    rows = workbook_scan(files)
    if keep is not None:
        rows = rows.where((F.col("row_no") == 0) | keep)
    return rows.select("file_path", "source_url", "payload", F.when(F.col("row_no") == 0, F.lit("not a complete workbook")).alias("failure"))


def _pages(files: DataFrame, payload, keep: Column | None = None) -> DataFrame:
    rows = page_items(files, ("results", "data"))
    if keep is not None:
        rows = rows.where((F.col("item_no") == 0) | F.coalesce(keep, F.lit(False)))
    rows = rows.withColumn("text", strict(F.col("item")))
    return payload(rows).select("file_path", "source_url", F.when(F.col("item_no") > 0, F.col("payload")).alias("payload"),
                                F.when(F.col("item_no") == 0, F.lit("not a complete JSON page")).alias("failure"))


def _report_payload(rows: DataFrame) -> DataFrame:
    flat = F.struct(*report_fields("text"))
    fields = F.coalesce(strict(F.try_variant_get("item", "$.fields", "variant")), F.lit("{}"))
    names = rows.select(flat.alias("r")).schema["r"].dataType.names
    return rows.withColumn("r", flat).withColumn("payload", object_of(**{n: quoted(F.col("r")[n]) for n in names}, raw=fields))


def joined_names(item: Column) -> Column:
    """The non-empty names of an activation's countries, joined; NULL if there is none."""
    countries = F.try_variant_get(item, "$.countries", "array<struct<short_name:string>>")
    names = F.filter(F.transform(countries, lambda c: c["short_name"]), lambda n: n != "")
    return F.nullif(F.array_join(names, ", "), F.lit(""))


def _activation_payload(rows: DataFrame) -> DataFrame:
    text = lambda path: quoted(F.try_variant_get("item", path, "string"))
    return rows.withColumn("payload", object_of(**{
        "Code": text("$.code"), "Title": text("$.name"), "Event Type": text("$.category.name"),
        "Date": text("$.activationTime"), "Country": quoted(joined_names(F.col("item"))), "_raw": F.col("text")}))


def landed_records(files: DataFrame, hazard: str = HAZARD) -> DataFrame:
    """The records of all catalogue files (source, source_url, file_path, content), ready for the raw table.

    Returns source, source_url, file_path, payload and failure. A file that can't be read gives
    one row with its failure and no payload. Of sources that list several kinds of disaster,
    only records of `hazard` count.
    """
    of = lambda source: files.where(F.col("source") == source).select("source_url", "file_path", "content")
    kind = F.try_variant_get(F.try_parse_json("payload"), "$['Disaster Type']", "string")
    slug = F.try_variant_get("item", "$.category.slug", "string")
    records = {
        ARCHIVE: _archive(of(ARCHIVE)), MASTERLIST: _workbook(of(MASTERLIST)),
        REGISTRY: _workbook(of(REGISTRY), F.coalesce(F.lower(kind).contains(hazard), F.lit(False))),
        REPORTS: _pages(of(REPORTS), _report_payload),
        ACTIVATIONS: _pages(of(ACTIVATIONS), _activation_payload, F.lower(slug) == hazard)}
    out = None
    for source, rows in records.items():
        rows = rows.select(F.lit(source).alias("source"), "source_url", "file_path", "payload", "failure")
        out = rows if out is None else out.unionByName(rows)
    return out
