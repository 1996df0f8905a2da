"""Value cleaning, payload fallbacks and date readers."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from deluge.functions.cleaning import clean_count, clean_double, clean_text, slug, text_list
from deluge.operators.conform import typed_archive_view


def _col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_doubles_and_counts(spark):
    assert _col(spark, ["2.75", "NaN", "inf", "", "junk", " 3 ", "1,5"], clean_double) == \
        [2.75, None, None, None, None, 3.0, None]
    assert _col(spark, ["7.9", "12,345", "--", "-2.5", "n/a"], clean_count) == \
        [7, 12345, None, -2, None]


def test_text_slug_and_lists(spark):
    assert _col(spark, ["  a \t", " ", None], clean_text) == ["a", None, None]
    assert _col(spark, ["Flash Flood!", None, "--"], slug) == ["flash-flood", "unknown", "unknown"]
    df = spark.createDataFrame([(["flood", "", None, " rain "],)], "v array<string>")
    assert df.select(text_list(F.col("v"))).collect()[0][0] == ["flood", "rain"]


def _archive(spark, bodies):
    """Archive payload rows made up for the test."""
    rows = [(i, "Dartmouth_FO", json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "seq bigint, source string, payload string")


def test_typed_archive_view_reads_clean_rows(spark):
    rows = typed_archive_view(_archive(spark, [
        {"event_id": "", "deaths": 0, "displaced": "12", "severity": "NaN", "latitude": "-3.5",
         "date_start": "2020-01-02", "country": ""},
        {"event_id": 7, "deaths": None, "severity": 1.5e0},
    ])).orderBy("seq").collect()
    assert rows[0]["source_event_id"] == "" and rows[0]["deaths"] == 0
    assert rows[0]["displaced"] == 12 and rows[0]["country"] is None
    assert rows[0]["latitude"] == -3.5 and rows[0]["severity"] != rows[0]["severity"]
    assert rows[1]["source_event_id"] == "7" and rows[1]["deaths"] is None
    assert rows[1]["severity"] == 1.5


def test_typed_archive_view_fails_on_unconvertible_count(spark):
    for bad in ("1,234", "--", "NaN", "381.9"):
        df = typed_archive_view(_archive(spark, [{"event_id": "1", "deaths": bad}]))
        with pytest.raises(Exception, match="cannot read deaths"):
            df.select("seq").count()
