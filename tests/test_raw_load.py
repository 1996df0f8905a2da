"""Loading landed files into the raw payload table, on made-up files."""

from __future__ import annotations

import json

import pytest

from deluge.operators import events as E
from deluge.operators.conform import ACTIVATIONS, CONFORMERS, REPORTS
from deluge.plans import landing
from deluge.plans.jobs import refresh_events
from deluge.sources.raw_table import COLUMNS, RawTable
from pyspark.sql import functions as F

FILES = "file_id long, source string, source_url string, file_path string, content binary"


def _page(key: str, *records: dict) -> bytearray:
    return bytearray(json.dumps({key: records}).encode())


def _report(number: int, **fields) -> dict:
    return {"id": number, "fields": fields} if fields else {"id": number}


def _activation(code: str, slug: str | None, *countries: str) -> dict:
    return {"code": code, "name": f"{slug} made up", "category": {"slug": slug, "name": slug}, "score": float("nan"),
            "activationTime": "2024-03-01T10:00:00+00:00", "countries": [{"short_name": c} for c in countries]}


@pytest.fixture(scope="module")
def base(spark):
    rows = [(1, REPORTS, "old", '{"id":"1"}'), (2, ACTIVATIONS, "old", "{}"), (9, "EM-DAT", "old", "{}")]
    return spark.createDataFrame(rows, "seq long, source string, batch_id string, payload string").selectExpr(
        "seq", "source", "string(null) source_url", "string(null) file_path", "batch_id",
        "timestamp'2024-01-01' ingested_at", "payload")


def _load(spark, base, path, files, modes=None):
    table = RawTable(spark, str(path), base)
    return table, landing.load_files(spark.createDataFrame(files, FILES), table, str(path / "log"), modes)


def test_sources_are_replaced_or_added_to(spark, base, tmp_path):
    flood = _activation("EMSR1", "Flood", "Chad", "", "Mali")
    files = [(1, REPORTS, "u", "r/1.json", _page("data", _report(7, name="A"), _report(7, name="A"), _report(8))),
             (2, ACTIVATIONS, "u", "a/1.json", _page("results", flood, _activation("EMSR2", "fire"), _activation("EMSR3", None))),
             (3, "EM-DAT", "u", "e/1.xlsx", bytearray(b"<html>made up</html>"))]
    table, rows = _load(spark, base, tmp_path, files, {REPORTS: "append"})
    found = rows.orderBy("seq").collect()
    assert rows.columns == list(COLUMNS) and len({r.seq for r in found}) == len(found)
    by_source = {s: [json.loads(r.payload) for r in found if r.source == s] for s in (REPORTS, ACTIVATIONS, "EM-DAT")}
    nothing = dict.fromkeys(["country", "date", "glide_number", "iso3", "status", "title", "url"])
    report = nothing | {"event_id": "7", "title": "A", "raw": {"name": "A"}}
    assert by_source[REPORTS] == [{"id": "1"}, report, report, nothing | {"event_id": "8", "raw": {}}]
    assert by_source[ACTIVATIONS] == [{"Code": "EMSR1", "Title": "Flood made up", "Event Type": "Flood", "Country": "Chad, Mali",
                                       "Date": "2024-03-01T10:00:00+00:00", "_raw": flood | {"score": None}}]
    assert by_source["EM-DAT"] == [{}]  # no file of it could be read
    log = {(r.source, r.status): (r.rows_ingested, r.message) for r in spark.read.parquet(str(tmp_path / "log")).collect()}
    assert log == {(REPORTS, "success"): (3, None), (ACTIVATIONS, "success"): (1, None),
                   ("EM-DAT", "failed"): (0, "not a complete workbook")}

    # A later load replaces one source, even by nothing, and leaves the others.
    before = {r.seq for r in found if r.source != REPORTS}
    _, rows = _load(spark, base, tmp_path, [(1, REPORTS, "u", "r/2.json", _page("data"))])
    assert {r.seq for r in rows.collect()} == before == {r.seq for r in table.rows().collect()}


def test_landed_events_reach_the_event_table(spark, sf001):
    raw = landing.raw_load(spark, sf001)
    none = spark.createDataFrame([], spark.read.parquet(f"{sf001}/hazard_events.parquet").schema)
    events, _ = refresh_events(raw, none.select(*E.EVENT_COLUMNS), F.current_timestamp())
    found = {r.source: (r.n, r.dated) for r in events.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"), F.count("date_start").alias("dated")).collect()}
    assert found.keys() == CONFORMERS.keys() and all(n == dated > 0 for n, dated in found.values())
