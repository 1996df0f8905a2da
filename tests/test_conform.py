"""The catalogue conformers on records written by hand, with the fields that each must give."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from deluge.operators import conform as C


def at(*parts: int) -> dt.datetime:
    return dt.datetime(*parts)


# Made-up records, each with the fields to compare.
RECORDS = {
    C.ARCHIVE: [
        ({"event_id": "7", "date_start": "2020-01-05", "date_end": "", "Ended": "2020-01-09", "deaths": "1,234", "displaced": 0,
          "Displaced": "50", "severity": "NaN", "country": " Chad ", "latitude": 12.5, "longitude": "15", "glide_number": "n"},
         {"source_event_id": "7", "date_start": at(2020, 1, 5), "date_end": at(2020, 1, 9), "deaths": 1234, "displaced": 50,
          "severity": None, "country": "Chad", "latitude": 12.5, "longitude": 15.0, "glide_number": "n"}),
        ({"ID": 9, "Began": "2021-02-03T00:30:00+02:00", "Dead": "--", "Country": "Peru", "MainCause": "Dam", "Severity": 1.5},
         {"source_event_id": "9", "date_start": at(2021, 2, 2, 22, 30), "deaths": None, "country": "Peru", "main_cause": "Dam",
          "event_name": None, "severity": 1.5, "url": None}),
        (None, {"source": C.ARCHIVE, "source_event_id": None, "date_start": None, "h3_index": None})],
    C.MASTERLIST: [
        ({"﹟": 12, "Glide ﹟": "FL-1", "Start Date": "11/23/88", "End Date": "2019-10-08 00:00:00", "Fatalities": "10,422",
          "Main Cause": "Rain", "Flood impact index": 3.5, "Severity": "2"},
         {"source_event_id": "12", "glide_number": "FL-1", "date_start": at(1988, 11, 23), "date_end": at(2019, 10, 8),
          "deaths": 10422, "main_cause": "Rain", "flood_impact_index": 3.5, "severity": 2.0, "latitude": None}),
        ({"ID": 0, "Id": "x5", "Began": "2/30/2020", "Dead": 3.9}, {"source_event_id": "x5", "date_start": None, "deaths": 3})],
    C.ACTIVATIONS: [
        ({"Code": "EMSR12", "Title": "T", "Event Type": "Flood", "Date": "11/03/2024, 10:30", "Country": "Chad, Mali"},
         {"source_event_id": "EMSR12", "event_name": "T", "date_start": at(2024, 11, 3, 10, 30), "country": "Chad, Mali",
          "url": C.DEFAULT_URLS.activation_prefix + "EMSR12"}),
        ({"code": "NOTACODE", "date": "25/12/2023, 09:00"}, {"source_event_id": "NOTACODE", "date_start": at(2023, 12, 25), "url": None}),
        ({"Code": "EMSR13", "Date": "11/03/24, 10:30"}, {"date_start": None}),
        ({"Code": "EMSR14", "Date": "2005-09-01T21:56:23+00:00"}, {"date_start": at(2005, 9, 1, 21, 56, 23)})],
    C.REGISTRY: [
        ({"DisNo.": "2020-1", "Start Year": 2020, "Start Month": 13, "Start Day": 31, "End Year": "2021", "Total Deaths": "5",
          "Magnitude": 7.5, "Disaster Type": "Flood", "Disaster Subtype": "", "No. Affected": 6, "River Basin": "Nile"},
         {"source_event_id": "2020-1", "date_start": at(2020, 12, 28), "date_end": at(2021, 1, 1), "deaths": 5, "severity": None,
          "flood_impact_index": 7.5, "main_cause": "Flood", "affected": 6, "river_basin": "Nile"}),
        ({"Year": 2014, "Country": "China", "ISO": "chn", "Disaster Type": "Flood", "Disaster Subtype": "Riverine flood", "Total Deaths": 3},
         {"source_event_id": "EMDAT-HDX-2014-CHN-riverine-flood", "event_name": "Riverine flood events in China, 2014",
          "date_start": at(2014, 1, 1), "date_end": at(2014, 12, 28), "deaths": 3}),
        ({"Year": "n/a", "Country": "China", "ISO": "CHN", "Disaster Type": "Flood"}, None)],
    C.REPORTS: [
        ({"event_id": "5", "title": "X", "date": "2003-08-29T00:00:00+00:00", "country": "Sri Lanka", "glide_number": None, "url": "u"},
         {"source_event_id": "5", "event_name": "X", "main_cause": "Flood", "date_start": at(2003, 8, 29), "country": "Sri Lanka",
          "glide_number": None, "url": "u"}),
        ({"id": 6, "name": "Y", "date_created": "soon"}, {"source_event_id": "6", "event_name": "Y", "date_start": None})],
}


@pytest.mark.parametrize("source", RECORDS)
def test_records_give_the_canonical_fields(spark, source):
    payloads = [(i, source, '{"cut' if record is None else json.dumps(record)) for i, (record, _) in enumerate(RECORDS[source])]
    other = next(s for s in RECORDS if s != source)
    landed = spark.createDataFrame(payloads + [(99, other, "{}")], "seq long, source string, payload string")
    found = {r.seq: r for r in C.CONFORMERS[source](landed).collect()}
    want = {i: fields for i, (_, fields) in enumerate(RECORDS[source]) if fields is not None}
    assert found.keys() == want.keys()
    for i, fields in want.items():
        assert {name: found[i][name] for name in fields} == fields
        assert found[i].source == source
