"""Anomalies and nested cell pages against brute-force computations in Python."""

from __future__ import annotations

import math
import statistics
from decimal import ROUND_HALF_UP, Decimal

from deluge.operators import events as E
from deluge.operators import series as TS
from deluge.plans import analysis


def test_residual_anomalies_match_brute_force(spark, sf001):
    decomposed = analysis.decompose_classical(spark, sf001).collect()
    by_country = {}
    for r in sorted(decomposed, key=lambda r: (r["country"], r["month"])):
        by_country.setdefault(r["country"], []).append(r)
    expected = set()
    for country, rows in by_country.items():
        flagged = []
        for t, row in enumerate(rows):
            window = [x["residual"] for x in rows[max(0, t - 12):t + 12]
                      if x["residual"] is not None]
            if row["residual"] is None or len(window) < 12:
                continue
            sd = statistics.stdev(window)
            if sd == 0:
                continue
            z = (row["residual"] - statistics.fmean(window)) / sd
            if abs(z) >= 2.5:
                rounded = float(Decimal(repr(z)).quantize(Decimal("0.01"), ROUND_HALF_UP))
                flagged.append((rounded, row["month"]))
        flagged.sort(key=lambda p: (-p[0], p[1]))
        for rank, (z, month) in enumerate(flagged, start=1):
            expected.add((country, month, z, rank))
    got = {(r["country"], r["month"], r["z"], r["rank"])
           for r in TS.residual_anomalies(TS.decompose_classical(
               analysis.dense_months(spark, sf001))).collect()}
    assert got == expected and got


def test_cell_detail_nests_newest_events(spark, sf0001):
    rows = E.unique_events(spark.read.parquet(f"{sf0001}/hazard_events.parquet")).collect()
    cells = sorted({r["h3_index"] for r in rows if r["h3_index"] is not None})
    wanted = cells[:3] + ["zzz-unknown"]
    got = {r["h3_index"]: r for r in analysis.cell_detail(spark, sf0001, wanted).collect()}
    assert set(got) == set(wanted)
    for cell in cells[:3]:
        members = [r for r in rows if r["h3_index"] == cell]
        newest = sorted(members, key=lambda r: (r["date_start"] is None,
                                                -(r["date_start"].timestamp()
                                                  if r["date_start"] else 0), r["id"]))[:200]
        assert [e["id"] for e in got[cell]["events"]] == [r["id"] for r in newest]
        assert got[cell]["event_count"] == len(members)
        sev = [r["severity"] for r in members if r["severity"] is not None]
        avg = got[cell]["avg_severity"]
        assert (avg is None and not sev) or math.isclose(avg, statistics.fmean(sev))
    unknown = got["zzz-unknown"]
    assert unknown["event_count"] == 0 and unknown["events"] == []
