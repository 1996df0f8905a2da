"""The quality report runs every check it can and marks the others as errors."""

from __future__ import annotations

from deluge.operators import quality as Q
from deluge.plans import analysis


def test_check_without_its_column_reports_error(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/hazard_events.parquet").drop("severity")
    signals = spark.read.parquet(f"{sf0001}/post_signals.parquet")
    posts = spark.read.parquet(f"{sf0001}/post_payloads.parquet")
    report = {r["check"]: (r["bad"], r["status"])
              for r in Q.quality_report(events, signals, posts).collect()}
    assert set(report) == {name for name, _ in Q.CHECK_ORDER}
    assert report["severity_out_of_range"] == (-1, "error")
    assert all(bad >= 0 for name, (bad, _) in report.items() if name != "severity_out_of_range")


def test_report_is_written_with_coverage(spark, sf0001, tmp_path):
    out = str(tmp_path / "quality")
    report = analysis.quality_report(spark, sf0001, out)
    assert report.count() == 15
    assert spark.read.parquet(f"{out}/event_coverage").count() > 0
    assert spark.read.parquet(f"{out}/signal_coverage").count() > 0
