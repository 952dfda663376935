"""Lateness from stored summaries against ranks counted on the events themselves. All events are made up."""

import bisect
import datetime as dt

import numpy as np

from gavel.functions.times import GRID_ORIGIN_MS, INTERVAL_MS
from gavel.plans.lateness import lateness_report, store_lateness
from gavel.plans.monitoring import LATENESS_QUANTILES, lateness_ms
from gavel.sources.schemas import EVENT_SCHEMA

DAY = 86_400_000
MONDAY = GRID_ORIGIN_MS + 12 * DAY  # 2026-11-09


def events(spark, n, days, seed):
    rng = np.random.default_rng(seed)
    at = MONDAY + (rng.random(n) ** 2 * days * DAY).astype(int)
    late = rng.lognormal(10, 2, n).astype(int)
    rows = [("e", "login", "u", int(a - b), int(a), "{}") for a, b in zip(at, late, strict=True)]
    return spark.createDataFrame([*rows, ("e", "login", "u", None, MONDAY, "{}")], EVENT_SCHEMA)


def test_days_and_weeks_come_from_stored_sketches(spark, scratch):
    df = events(spark, 20_000, 10, 1)
    store_lateness(df, scratch, MONDAY, MONDAY + 10 * DAY)
    plain = [(r.processing_time, r.late) for r in df.select("processing_time", lateness_ms().alias("late")).where("late IS NOT NULL").collect()]
    for period, days in (("day", 1), ("week", 7)):
        report = sorted(lateness_report(spark, scratch, period).collect(), key=lambda r: r.period_start)
        assert len(report) == -(-10 // days)
        for i, r in enumerate(report):
            values = sorted(late for at, late in plain if i * days <= (at - MONDAY) // DAY < (i + 1) * days)
            assert (r.period_start, r.rows, r.max_ms) == (dt.date(2026, 11, 9) + dt.timedelta(i * days), len(values), values[-1])
            for q, found in zip(LATENESS_QUANTILES, (r.p50_ms, r.p90_ms, r.p99_ms), strict=True):
                low, high = bisect.bisect_left(values, found), bisect.bisect_right(values, found)
                assert low - 0.01 * len(values) - 1 <= q * len(values) <= high + 0.01 * len(values) + 1


def test_a_span_summarised_again_replaces_only_itself(spark, scratch):
    df = events(spark, 500, 2, 2)
    store_lateness(df, scratch, MONDAY, MONDAY + 2 * DAY)
    first, second = sorted(lateness_report(spark, scratch).collect())
    store_lateness(df.limit(0), scratch, MONDAY, MONDAY + DAY)
    assert lateness_report(spark, scratch).collect() == [second]
    store_lateness(df, scratch, MONDAY, MONDAY + DAY)
    assert [r.rows for r in sorted(lateness_report(spark, scratch).collect())] == [first.rows, second.rows]
    one = [(MONDAY + DAY, MONDAY + DAY + INTERVAL_MS)]
    assert sum(r.rows for r in lateness_report(spark, scratch, spans=one).collect()) < second.rows


def test_no_events_give_an_empty_report(spark, scratch):
    assert lateness_report(spark, f"{scratch}/none", "week").collect() == []
