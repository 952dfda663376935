"""The deduplicating stream, stopped and started again, against the batch form. All events are made up."""

import random

import pytest

from gavel.plans.activity import events_deduplicated
from gavel.sources.schemas import EVENT_SCHEMA
from gavel.sources.segments import Load, segments
from gavel.streaming.dedup import DAY_MS, compact_single_events, single_events, start_single_events
from gavel.streaming.ingest import read_landed, run_to_completion

START = 1793383200000
MINUTE = 60_000


def stream(spark, scratch, rows):
    """Lands the rows as one more file, then takes what has landed."""
    if rows:
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    landed = read_landed(spark, f"{scratch}/landing", EVENT_SCHEMA)
    run_to_completion(start_single_events(landed, f"{scratch}/events", f"{scratch}/checkpoint", available_now=True))


def stored(spark, scratch):
    return sorted(map(str, single_events(spark, f"{scratch}/events").drop("interval_start").collect()))


def test_each_event_is_stored_once_across_batches_and_stops(spark, scratch, monkeypatch):
    random.seed(8)
    rows = []
    for i in range(300):
        name = None if i % 10 == 0 else f"e{random.randrange(90)}"
        rows.append((name, "Login" if i % 7 else "login", f"u{i % 2}", -5 * DAY_MS, START + random.randrange(30) * MINUTE, f"{{\"n\":{i}}}"))
    rows += rows[:40]
    rows.sort(key=lambda r: r[4])
    cuts = [START + m * MINUTE for m in (0, 1, 2, 9, 9.5, 20, 30)]
    for i, (lo, hi) in enumerate(zip(cuts, cuts[1:], strict=False)):
        part = [r for r in rows if lo <= r[4] < hi]
        if i == 2:  # stopped just before, then just after its commit
            commit = Load.commit
            for stop in (lambda self: 1 / 0, lambda self: (commit(self), 1 / 0)):
                with monkeypatch.context() as patch, pytest.raises(Exception, match="ZeroDivisionError|division by zero"):
                    patch.setattr(Load, "commit", stop)
                    stream(spark, scratch, part)
                part = []
        stream(spark, scratch, part)
    want = events_deduplicated(spark.createDataFrame(rows, EVENT_SCHEMA)).drop("deliveries")
    want = sorted(map(str, want.collect()))
    assert len(want) < 300
    assert stored(spark, scratch) == want
    compact_single_events(spark, f"{scratch}/events", START, START + DAY_MS)
    assert len(segments(spark, f"{scratch}/events")) == 1
    assert stored(spark, scratch) == want


def test_deliveries_are_remembered_for_a_bounded_time(spark, scratch):
    event = lambda at: ("e", "login", "u", START, START + at, "{}")
    for at in (0, DAY_MS - MINUTE, 3 * DAY_MS):
        stream(spark, scratch, [event(at)])
    assert stored(spark, scratch) == sorted(map(str, spark.createDataFrame([event(0), event(3 * DAY_MS)], EVENT_SCHEMA).collect()))
