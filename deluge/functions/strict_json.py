"""JSON text in one fixed form, so that equal records are equal texts.

Keys are sorted by code point at every depth, no spaces stand between tokens, characters
beyond ASCII stand as they are, and numbers are plain decimals without needless zeros.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING = r'"(?:[^"\\]++|\\.)*+"'
# From the end of the last match up to the next NaN or infinity outside of strings.
_TO_NO_NUMBER = rf'\G((?:{_STRING}|[^"NI-]++|-(?!I))*+)(?:NaN|-?Infinity)'
_TOKENS = rf"{_STRING}|-?[0-9][0-9.E+-]*+|[^\"0-9-]++|-"


def plain_number(number: Column) -> Column:
    """A number's text as a plain decimal, such as 763374000 for 7.63374E8; NULL if it is no finite number."""
    value = number.cast("string").try_cast("double")
    # The text of a double is its shortest form; as a decimal in a variant it is only spelled out.
    plain = F.to_json(F.to_variant_object(F.array(value.cast("string").try_cast("decimal(38,18)"))))
    plain = F.when(F.abs(value) < 1e19, F.regexp_replace(plain, r"[\[\]]", "")).otherwise(value.cast("string"))
    return F.when(value == 0, F.lit("0")).when(~F.isnan(value) & (F.abs(value) != float("inf")), plain)


def quoted(text: Column) -> Column:
    """A text as a JSON string; NULL stays NULL."""
    listed = F.to_json(F.array(text))
    return F.when(text.isNotNull(), F.substring(listed, F.lit(2), F.length(listed) - 2))


def json_object(entries: Column) -> Column:
    """The JSON object of an array of (name, value) structs, whose values are JSON texts or NULL."""
    sorted_entries = F.array_sort(F.transform(entries, lambda e: F.struct(e["name"].alias("name"), e["value"].alias("value"))))
    return F.concat(F.lit("{"), F.array_join(F.transform(sorted_entries, lambda e: F.concat(
        quoted(e["name"]), F.lit(":"), F.coalesce(e["value"], F.lit("null")))), ","), F.lit("}"))


def object_of(**values: Column) -> Column:
    """The JSON object of some columns that hold JSON texts, by name."""
    return json_object(F.array(*(F.struct(F.lit(k).alias("name"), v.alias("value")) for k, v in values.items())))


def parsed(text: Column) -> Column:
    """JSON text as a variant, NaN and infinities as null at any depth; NULL if it isn't complete JSON."""
    return F.try_parse_json(F.regexp_replace(text, _TO_NO_NUMBER, "$1null"))


def strict(value: Column) -> Column:
    """A variant as JSON text in the fixed form.

    Whole numbers of more than 38 digits are rounded as doubles are.
    """
    text = F.to_json(value)
    tokens = F.transform(F.regexp_extract_all(text, F.lit(_TOKENS), F.lit(0)), lambda t: F.when(
        t.rlike(r"^-?[0-9].*(?:E|\.0$)"), plain_number(t)).otherwise(t))
    return F.when(text.rlike(r"[0-9]E|\.0(?![0-9])"), F.array_join(tokens, "")).otherwise(text)
