"""Live alerts over streams that are stopped and started again, against the batch alert and plain rules.

All events and reports are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

from gavel.plans.monitoring import error_burst_alert
from gavel.sources.schemas import EVENT_SCHEMA
from gavel.sources.segments import Load
from gavel.streaming import alerts
from gavel.streaming.ingest import read_landed, run_to_completion

START = 1793383200000
MINUTE = 60_000


def errors(spark):
    random.seed(5)
    times = sorted(random.choice([0, 9, 20, 21, 40]) * MINUTE + random.randrange(6 * MINUTE) for _ in range(60))
    times += [50 * MINUTE, 55 * MINUTE, 55 * MINUTE, 60 * MINUTE + 1, 65 * MINUTE + 1]  # a window of exactly five minutes
    rows = [(f"e{i}", "api_error", "u", 0, START + t, '{"status":500}' if i % 5 else '{"status":503}') for i, t in enumerate(times)]
    return spark.createDataFrame([*rows, rows[7], (None, "login", "u", 0, START, "{}")], EVENT_SCHEMA)


def test_live_bursts_equal_the_batch_alert_across_restarts(spark, scratch, monkeypatch):
    events = errors(spark)
    landing, path, checkpoint = f"{scratch}/landing", f"{scratch}/alerts", f"{scratch}/checkpoint"

    def run():
        stream = read_landed(spark, landing, EVENT_SCHEMA)
        run_to_completion(alerts.start_burst_alerts(stream, path, checkpoint, available_now=True))

    cuts = [0, 3, 10, 11, 22, 22.5, 45, 57, 100]
    for i, (lo, hi) in enumerate(zip(cuts, cuts[1:], strict=False)):
        part = events.where((F.col("processing_time") >= START + lo * MINUTE) & (F.col("processing_time") < START + hi * MINUTE))
        part.coalesce(1).write.mode("append").parquet(landing)
        if i == 4:  # stopped just before, then just after its commit
            commit = Load.commit
            for stop in (lambda self: 1 / 0, lambda self: (commit(self), 1 / 0)):
                with monkeypatch.context() as patch, pytest.raises(Exception, match="ZeroDivisionError|division by zero"):
                    patch.setattr(Load, "commit", stop)
                    run()
        run()
    want = sorted(map(tuple, error_burst_alert(events).collect()))
    assert len(want) > 20
    assert sorted(map(tuple, alerts.burst_alerts(spark, path).collect())) == want


def test_intervals_are_settled_once_and_in_order():
    assert alerts.settle(0, [0, 20, 50], 30, 10) == (30, [50], [10])
    assert alerts.settle(30, [50], 31, 10) == (40, [50], [30])
    assert alerts.settle(40, [], 10, 10) == (40, [], [])


def test_silent_runs_are_reported_while_the_stream_runs(spark, scratch):
    landing, out = f"{scratch}/reports", f"{scratch}/missing"
    width, end = 120_000, START + 40 * 120_000
    silent = {"events": {3, 4, 20, 38, 39}, "people": {0, 39}, "third": set(range(40))}

    def land(which):
        rows = [(feed, START + i * width, 0) for feed, gone in silent.items() for i in which if i not in gone]
        if rows:
            spark.createDataFrame(rows, alerts.REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    alerts.register_feeds(spark, list(silent), START, landing)
    land(range(22))
    stream = alerts.missing_reports(read_landed(spark, landing, alerts.REPORT_SCHEMA, max_files_per_trigger=1), end, patience_ms=12_000)
    query = alerts.start_missing_report_alerts(stream, out, f"{scratch}/checkpoint", "1 second")
    land([23, 22, *range(24, 40)])
    alerts.wait_until_settled(query, 200)
    got = sorted(map(tuple, spark.read.schema(alerts.MISSING_SCHEMA).parquet(out).collect()))
    assert got == sorted((feed, START + i * width, START + (i + 1) * width) for feed, gone in silent.items() for i in gone)
