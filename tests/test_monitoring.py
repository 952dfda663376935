"""Alerts and lateness statistics against brute-force versions, on rows built here.

The error events below are made up for the tests: bursts at window edges, a
hot millisecond holding many repeated rows, a 503 and a status given as text.
"""

import random

from pyspark.sql import functions as F

from gavel.operators.alerts import trailing_counts
from gavel.plans import monitoring
from gavel.sources.schemas import EVENT_SCHEMA

BASE = 1793383200000


def error_rows():
    rng = random.Random(7)
    rows = []
    times = [BASE + rng.randrange(0, 3_000_000) for _ in range(120)]
    times += [BASE + 299_999, BASE + 300_000, BASE + 600_000, BASE + 600_000, BASE + 900_001]
    times += [BASE + 1_234_567] * 40  # one hot millisecond
    for i, t in enumerate(times):
        rows.append((f"i{i}", "api_error", f"u{i % 5}", t - 1000, t, '{"status":500,"endpoint":"/x"}'))
    rows.append(("n1", "api_error", "u", BASE, BASE + 1, '{"status":503}'))
    rows.append(("n2", "api_error", "u", BASE, BASE + 2, '{"status":"500"}'))
    rows.append(("n3", "Api_Error", "u", BASE, BASE + 3, '{"status":500}'))
    rows.append(("n4", "page_view", "u", BASE, BASE + 4, '{"status":500}'))
    return rows


def test_burst_alert_matches_brute_force(spark):
    rows = error_rows()
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = sorted((r["insert_id"], r["errors_5m"]) for r in monitoring.error_burst_alert(df).collect())
    errors = [r for r in rows if r[0].startswith("i")]
    expected = []
    for r in errors:
        n = sum(1 for o in errors if r[4] - 300_000 <= o[4] <= r[4])
        if n >= 3:
            expected.append((r[0], n))
    assert got == sorted(expected)


def test_trailing_counts_bucket_edges(spark):
    times = [0, 299_999, 300_000, 300_001, 600_000, 600_001, 900_000]
    df = spark.createDataFrame([(t,) for t in times], "t bigint")
    got = {r["t"]: r["n"] for r in trailing_counts(df, "t", 300_000, "n").collect()}
    for t in times:
        assert got[t] == sum(1 for o in times if t - 300_000 <= o <= t)


def test_missing_intervals(spark):
    rows = [("a", "x", "u", 0, BASE + 5, "{}"), ("b", "x", "u", 0, BASE + 240_001, "{}")]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = [tuple(r) for r in monitoring.missing_interval_alert(df, BASE - 120_000, BASE + 480_000).orderBy("interval_start").collect()]
    assert got == [
        (BASE - 120_000, BASE),
        (BASE + 120_000, BASE + 240_000),
        (BASE + 360_000, BASE + 480_000),
    ]


def test_late_events_and_quantiles(spark):
    day = 86_400_000
    # Event times are New York wall readings: 4 hours behind UTC in late October.
    edt = 4 * 3_600_000
    rows = [(f"r{i}", "x", "u", BASE - edt - lag, BASE, "{}") for i, lag in enumerate(range(0, 200 * 60_000, 60_000))]
    rows.append(("late", "x", "u", BASE - edt - 2 * day, BASE, "{}"))
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    late = monitoring.late_event_report(df).collect()
    assert [(r["insert_id"], r["lateness_ms"]) for r in late] == [("late", 2 * day)]
    q = monitoring.event_lateness_quantiles(df).first()
    lags = sorted(list(range(0, 200 * 60_000, 60_000)) + [2 * day])
    n = len(lags)
    assert q["rows"] == n and q["max_ms"] == 2 * day
    for p, name in [(0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")]:
        rank = lags.index(q[name]) + 1
        assert abs(rank - -(-p * n // 1)) <= 0.01 * n + 1


def test_server_error_predicate(spark):
    df = spark.createDataFrame(error_rows(), EVENT_SCHEMA)
    names = {r["insert_id"] for r in df.filter(~monitoring.is_server_error()).collect()}
    assert names == {"n1", "n2", "n3", "n4"}
    assert df.filter(monitoring.is_server_error()).count() == len(error_rows()) - 4
    assert df.select(F.count("*")).first()[0] == len(error_rows())
