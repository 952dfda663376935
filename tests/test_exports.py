"""Interval exports, replays, backfill and catch-up on rows built here.

The events below are made up for the tests: a late event, an event whose
time follows its processing, repeated rows, a null insert id and non-ASCII
properties.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gavel.plans import exports
from gavel.sources.files import load_ndjson, stage_ndjson
from gavel.sources.schemas import EVENT_SCHEMA

START = 1793383200000  # 2026-10-30 18:00 UTC
E = dt.datetime(2026, 10, 30, 18, 0, 28, 123456, tzinfo=dt.timezone.utc)
DAY = 86_400_000


def events(spark):
    rows = [
        ("a", "page_view", "u1", START - 4 * DAY, START + 5, '{"p":"x"}'),  # four days late
        ("b", "bid_placed", "u2", START + 999_999, START + 10, '{"amount":1.50}'),  # clock skew
        ("c", "search", "u3", START, START + 119_999, '{"q":"café"}'),
        ("c", "search", "u3", START, START + 119_999, '{"q":"café"}'),  # repeated row
        (None, "login", "u4", START, START + 120_000, '{"k":null}'),  # next interval
        ("d", "login", "u5", START, START - 1, "{}"),  # previous interval
        ("e", "login", "u6", START, START + 3 * 120_000 + 7, "{}"),
    ]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def people(spark):
    rows = [
        ("u1", START + 1, 1544400028123, '{"name":"Ñandú","x":null}', ["vip"]),
        ("u1", START + 1, 1544400028123, '{"name":"Ñandú","x":null}', ["vip"]),
        ("u2", START + 120_000, None, None, None),
        ("u3", None, 5, "{}", []),
        ("u4", START - 1, 5, "{}", []),
    ]
    return spark.createDataFrame(rows, "distinct_id string, time bigint, last_seen bigint, properties string, labels array<string>")


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_event_export_by_processing_time(spark, scratch):
    n = exports.export_events_interval(events(spark), E, f"{scratch}/t", f"{scratch}/s")
    assert n == 4
    got = exports.events_table_interval(spark, f"{scratch}/t", START)
    assert sorted(r["insert_id"] or "" for r in got.collect()) == ["a", "b", "c", "c"]
    assert {r["interval_start"] for r in got.collect()} == {START}
    # The staged object is removed after the load.
    assert not (scratch and __import__("os").path.exists(f"{scratch}/s/data/20261030-events_interval-{START}"))


def test_replay_replaces_interval(spark, scratch):
    ev = events(spark)
    later = E + dt.timedelta(seconds=120)
    for e in (E, later, E):
        exports.export_events_interval(ev, e, f"{scratch}/t", f"{scratch}/s")
    table = exports.events_table(spark, f"{scratch}/t")
    assert table.count() == 5
    assert table.filter(F.col("interval_start") == START).count() == 4
    counts = exports.load_counts(spark, f"{scratch}/t").collect()
    assert sorted((r["interval_start"], r["rows"]) for r in counts) == [(START, 4), (START + 120_000, 1)]


def test_people_export_labels_and_keeps_nulls(spark, scratch):
    n = exports.export_people_interval(people(spark), E, f"{scratch}/t", f"{scratch}/s")
    assert n == 2
    rows = exports.people_table_interval(spark, f"{scratch}/t", START).collect()
    assert rows[0]["time"] == "2026-10-30T18:00:00.001 America/New_York"
    assert rows[0]["last_seen"] == "2018-12-10T00:00:28.123 America/New_York"
    assert rows[0]["properties"] == '{"name":"Ñandú","x":null}'
    assert rows[0]["labels"] == ["vip"]


def test_empty_interval_reports_zero(spark, scratch):
    n = exports.export_events_interval(events(spark), E + dt.timedelta(hours=5), f"{scratch}/t", f"{scratch}/s")
    assert n == 0
    counts = exports.load_counts(spark, f"{scratch}/t").collect()
    assert [(r["interval_start"], r["rows"]) for r in counts] == [(START + 5 * 3_600_000, 0)]


def test_backfill_each_row_once_and_rerun_replaces(spark, scratch):
    ev = events(spark)
    span = (START - 120_000, START + 5 * 120_000)
    exports.backfill_events(ev, f"{scratch}/t", *span)
    first = multiset(exports.events_table(spark, f"{scratch}/t"))
    assert len(first) == 7
    exports.backfill_events(ev, f"{scratch}/t", *span)
    assert multiset(exports.events_table(spark, f"{scratch}/t")) == first
    keys = {r["interval_key"] for r in exports.events_table(spark, f"{scratch}/t").collect()}
    assert f"data/20261030-events_interval-{START}" in keys
    counts = {r["interval_start"] - START: r["rows"] for r in exports.load_counts(spark, f"{scratch}/t").collect()}
    assert counts == {-120_000: 1, 0: 4, 120_000: 1, 240_000: 0, 360_000: 1, 480_000: 0}


def test_catch_up_loads_only_missing_intervals(spark, scratch):
    ev = events(spark)
    span = (START - 120_000, START + 5 * 120_000)
    exports.backfill_events(ev, f"{scratch}/full", *span)
    exports.backfill_events(ev, f"{scratch}/t", span[0], START + 120_000)
    added = exports.catch_up_events(ev, f"{scratch}/t", *span)
    before = multiset(exports.events_table(spark, f"{scratch}/t").select(*added.columns).filter(F.col("interval_start") < START + 120_000))
    added_rows = multiset(added)
    assert len(added_rows) == 2
    assert all(r[6] >= START + 120_000 for r in added_rows)
    assert sorted(before + added_rows, key=repr) == multiset(exports.events_table(spark, f"{scratch}/full").select(*added.columns))
    again = exports.catch_up_events(ev, f"{scratch}/t", *span)
    assert again.count() == 0


def test_stage_roundtrip_and_malformed_records(spark, scratch):
    ev = events(spark)
    back = exports.stage_roundtrip(ev, E, scratch)
    assert multiset(back) == multiset(
        ev.filter((F.col("processing_time") >= START) & (F.col("processing_time") < START + 120_000))
    )
    bad = spark.createDataFrame([('{"insert_id":"x","time":"not a number"}',)], "value string")
    bad.write.text(f"{scratch}/bad")
    with pytest.raises(Exception):
        load_ndjson(spark, f"{scratch}/bad", EVENT_SCHEMA).collect()
    assert stage_ndjson(ev.limit(0), f"{scratch}/empty") == 0


def test_load_report_has_every_interval(spark):
    span = (START - 120_000, START + 5 * 120_000)
    report = exports.export_load_report(events(spark), people(spark), *span)
    rows = report.collect()
    assert len(rows) == 12
    assert sum(r["rows"] for r in rows if r["feed"] == "events") == 7
    assert sum(r["rows"] for r in rows if r["feed"] == "people") == 4


def test_missing_table_reads_empty(spark, scratch):
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{scratch}/none").collect()
    assert exports.events_table_interval(spark, f"{scratch}/none", START).count() == 0
