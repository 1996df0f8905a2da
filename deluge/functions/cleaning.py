"""Column expressions that clean loosely typed values.

Everything here returns a `Column` built from Spark's own functions, so it runs
inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or scientific number, the way a float parser reads it.
NUMBER_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"
# Leading and trailing white space in any script.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode included."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def clean_text(c: Column) -> Column:
    """Trim white space; an empty result is NULL."""
    return F.nullif(strip_space(c.cast("string")), F.lit(""))


def _finite(d: Column) -> Column:
    return F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(None)).otherwise(d)


def clean_double(c: Column) -> Column:
    """A finite double from text or NULL; NaN, infinities and junk give NULL.

    Commas are not removed, so "1,5" is junk here.
    """
    t = strip_space(c.cast("string"))
    return _finite(F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")))


def clean_count(c: Column) -> Column:
    """A whole count from text or NULL: commas removed, truncated toward zero."""
    t = strip_space(F.regexp_replace(c.cast("string"), ",", ""))
    d = _finite(F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")))
    return d.try_cast("bigint")


def clamp_unit(c: Column) -> Column:
    """Bound a score to [0, 1]; NULL stays NULL."""
    return F.when(c.isNull(), F.lit(None)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), c)))


def slug(c: Column) -> Column:
    """Lower case, runs outside a-z0-9 become '-', ends trimmed; empty is 'unknown'."""
    s = F.regexp_replace(F.regexp_replace(F.lower(c.cast("string")), "[^a-z0-9]+", "-"),
                         "^-+|-+$", "")
    return F.coalesce(F.nullif(s, F.lit("")), F.lit("unknown"))


def text_list(c: Column) -> Column:
    """Trim each element of a string array and drop NULL and blank ones; NULL gives []."""
    trimmed = F.transform(F.coalesce(c, F.array().cast("array<string>")), strip_space)
    return F.filter(trimmed, lambda x: x.isNotNull() & (x != F.lit("")))


def sha256_hex(c: Column) -> Column:
    """Lower-hex SHA-256 of the UTF-8 text."""
    return F.sha2(c.cast("string"), 256)


def geojson_point(geometry: Column) -> Column:
    """GeoJSON point text from a struct<lon, lat>, longitude first; NULL stays NULL."""
    coords = F.concat(F.lit("["), geometry["lon"].cast("string"), F.lit(","),
                      geometry["lat"].cast("string"), F.lit("]"))
    return F.when(geometry.isNull(), F.lit(None)).otherwise(
        F.concat(F.lit('{"type":"Point","coordinates":'), coords, F.lit("}")))


def make_point(lat: Column, lon: Column) -> Column:
    """A struct<lon, lat> point when both coordinates exist, else NULL."""
    return F.when(lat.isNotNull() & lon.isNotNull(),
                  F.struct(lon.cast("double").alias("lon"), lat.cast("double").alias("lat")))


def round_half_up(c: Column, places: int) -> Column:
    """Round half away from zero, the way SQL ROUND does on decimals."""
    return F.round(c, places)
