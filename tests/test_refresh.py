"""The catalogue refresh reports what it loaded per source."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from deluge.operators.conform import CONFORMERS
from deluge.plans import jobs
from deluge.sources.sinks import write_fresh
from deluge.sources.tables import EVENT_PAYLOADS, HAZARD_EVENTS, load


def test_a_failing_source_counts_as_minus_one_and_the_others_load(spark, sf0001):
    def broken(landed):
        return landed.select("no_such_column")

    run_at = F.lit(datetime.now(timezone.utc))
    merged, status = jobs.refresh_events(load(spark, sf0001, EVENT_PAYLOADS), load(spark, sf0001, HAZARD_EVENTS),
                                         run_at, CONFORMERS | {"EM-DAT": broken})
    events = write_fresh(merged, spark, "events")
    counts = dict(jobs.source_counts(events, status, run_at).collect())
    assert counts.pop("EM-DAT") == -1 and set(counts) == set(CONFORMERS) - {"EM-DAT"}
    assert all(n > 0 for n in counts.values())
    assert sum(counts.values()) == events.where(F.col("loaded_at") == run_at).count()


def test_refresh_writes_the_event_table(spark, sf0001):
    assert jobs.event_refresh(spark, sf0001).columns == load(spark, sf0001, HAZARD_EVENTS).columns
