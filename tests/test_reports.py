"""Report pages flattened to rows."""

from __future__ import annotations

import json

from deluge.operators.conform import flatten_reports
from deluge.plans import events
from deluge.sources.tables import LANDED_FILES, load


def test_flatten_reports_on_odd_pages(spark):
    # Made-up pages: a full record, records with missing parts, a NaN token and a cut-off download.
    full = {"id": "7", "fields": {"name": " Floods ", "date": {"created": "2020-01-02"}, "status": "past", "glide": "G",
                                  "country": [{"name": "Peru", "iso3": "PER"}, {"name": "Chile"}], "url": "u"}}
    page = json.dumps({"data": [full, {"id": 8}, {"id": "9", "fields": {"country": [], "score": float("nan")}}, full]})
    rows = [(1, "ReliefWeb", "a.json", page.encode()), (2, "ReliefWeb", "b.json", page[:-9].encode()),
            (3, "ReliefWeb", "c.csv", page.encode()), (4, "EM-DAT", "d.json", page.encode()),
            (5, "ReliefWeb", "e.json", b"<html>busy</html>"), (6, "ReliefWeb", "f.json", b"")]
    files = spark.createDataFrame(rows, "file_id long, source string, file_path string, content binary")
    first = ("7", " Floods ", "2020-01-02", "Peru", "per", "past", "G", "u")
    assert sorted(tuple(r) for r in flatten_reports(files).collect()) == [
        (1, 1, *first), (1, 2, "8", *[None] * 7), (1, 3, "9", *[None] * 7), (1, 4, *first)]


def test_flatten_reports_equals_plain_parsing(spark, sf0001):
    want = []
    for f in load(spark, sf0001, LANDED_FILES).where("source = 'ReliefWeb' and file_path like '%.json'").collect():
        try:
            items = json.loads(bytes(f.content))["data"]
        except ValueError:
            continue
        want += [(f.file_id, k, i.get("id"), (i.get("fields") or {}).get("name")) for k, i in enumerate(items, 1)]
    got = events.flatten_reports(spark, sf0001).select("file_id", "item_no", "event_id", "title").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want)) and want
