"""Attribute rows of zipped shapefiles as raw payload rows.

An attribute table (dBase) has a header with the width of each field, and after it records of
equal length, so column expressions cut it into records and the records into values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deluge.functions.strict_json import json_object, plain_number, quoted
from deluge.sources.archives import entries
from deluge.sources.sinks import write_fresh

NO_SHAPEFILE, UNREADABLE = "no_shapefile", "unreadable"


def _number(data: Column, at: int, size: int) -> Column:
    """An unsigned number stored with its lowest byte first, at a place counted from 0."""
    byte = lambda i: F.conv(F.hex(F.substring(data, at + i + 1, 1)), 16, 10).cast("int")
    return sum((byte(i) * 256 ** i for i in range(1, size)), byte(0))


def _text(data: Column) -> Column:
    return F.make_valid_utf8(data.cast("string"))


def _fields(data: Column, header: Column) -> Column:
    """Name, kind and width of each field."""
    all_fields = F.transform(F.sequence(F.lit(0), F.floor((header - 33) / 32).cast("int") - 1),
                             lambda i: F.substring(data, i * 32 + 33, F.lit(32)))
    return F.transform(F.filter(all_fields, lambda f: ~F.hex(F.substring(f, 1, 1)).isin("0D", "00")), lambda f: F.named_struct(
        F.lit("name"), F.regexp_replace(_text(F.substring(f, 1, 11)), r"\x00[\s\S]*$", ""),
        F.lit("kind"), _text(F.substring(f, 12, 1)), F.lit("width"), _number(f, 16, 1)))


def _placed(fields: Column) -> Column:
    """The fields with the start of each within a record (from 1)."""
    before = lambda i: F.aggregate(F.slice(fields, F.lit(1), i), F.lit(2), lambda a, f: a + f["width"])
    return F.transform(fields, lambda f, i: F.named_struct(
        F.lit("name"), f["name"], F.lit("kind"), f["kind"], F.lit("start"), before(i), F.lit("width"), f["width"]))


def _trimmed(record: Column, field: Column) -> Column:
    """A field's value as text, without the blanks around it."""
    return F.regexp_replace(_text(F.substring(record, field["start"], field["width"])), r"^[\s\x00]+|[\s\x00]+$", "")


def _value(kind: Column, text: Column) -> Column:
    """A field's text as JSON text; blank numbers, dates and marks are NULL, blank texts are empty."""
    date = F.try_to_date(text, "yyyyMMdd").cast("string")
    return (F.when(kind.isin("N", "F", "I", "O"), plain_number(text)).when(kind == "D", quoted(date))
            .when(kind == "L", F.when(F.upper(text).isin("T", "Y"), F.lit("true"))
                  .when(F.upper(text).isin("F", "N"), F.lit("false"))).otherwise(quoted(text)))


def shapefile_attribute_scan(files: DataFrame) -> DataFrame:
    """Attribute rows of the first shapefile in each archive (file_id, source, file_path, content).

    Returns the columns of `files` but content, with row_no (from 1, deleted records left out),
    payload, a JSON object in the form of `deluge.functions.strict_json`, and failure. An archive
    that fails gives one row with row_no 0 and `no_shapefile` or, for content that isn't a
    complete archive or a shapefile without attributes, `unreadable`. Texts are read as UTF-8.
    """
    about = [c for c in files.columns if c != "content"]
    parts = write_fresh(entries(files, (".dbf",)), files.sparkSession, "shapefile-parts")
    stem = lambda c: F.lower(F.regexp_replace(c, r"\.[^.]*$", ""))
    shapes = parts.where(F.lower("entry").endswith(".shp")).groupBy("archive").agg(F.min_by("entry", "entry_no").alias("shape"))
    tables = parts.where(F.col("data").isNotNull()).join(shapes, "archive").where(stem(F.col("entry")) == stem(F.col("shape")))
    data, header = F.col("data"), F.col("header")
    cut = tables.withColumns({"header": _number(data, 8, 2), "size": _number(data, 10, 2), "records": _number(data, 4, 4)})
    # The fields are read once for each table, before its records are rows.
    cut = cut.withColumn("fields", _fields(data, header)).withColumn("fields", _placed(F.col("fields")))
    # Records that a cut or wrong header promises beyond the end of the file don't exist.
    there = F.when(F.col("size") > 0, F.least("records", F.floor((F.length("data") - header) / F.col("size")))).cast("int")
    records = F.when(there > 0, F.transform(F.sequence(F.lit(0), there - 1), lambda i: F.substring(
        data, i * F.col("size") + header + 1, F.col("size"))))
    live = F.filter(records, lambda r: F.hex(F.substring(r, 1, 1)) != "2A")
    rows = cut.select("archive", "fields", F.posexplode(live).alias("at", "record"))
    texts = F.transform("fields", lambda f: F.struct(f["name"].alias("name"), f["kind"].alias("kind"), _trimmed(F.col("record"), f).alias("text")))
    payload = json_object(F.transform(texts, lambda t: F.struct(t["name"].alias("name"), _value(t["kind"], t["text"]).alias("value"))))
    archives = parts.where("entry_no = 0").select("archive", *about, (F.col("entry").isNull()).alias("broken"))
    failed = archives.join(tables.select("archive").distinct(), "archive", "left_anti").join(shapes, "archive", "left").select(
        *about, F.lit(0).cast("long").alias("row_no"), F.lit(None).cast("string").alias("payload"),
        F.when(F.col("broken") | F.col("shape").isNotNull(), F.lit(UNREADABLE)).otherwise(F.lit(NO_SHAPEFILE)).alias("failure"))
    return archives.join(rows, "archive").select(
        *about, (F.col("at") + 1).cast("long").alias("row_no"), payload.alias("payload"),
        F.lit(None).cast("string").alias("failure")).unionByName(failed)
