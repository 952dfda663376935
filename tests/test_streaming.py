"""Streaming ingestion and windowed counts on files landed here.

The landed events are made up for the tests; one is five days late.
"""

import glob
import os

import pytest
from pyspark.sql import functions as F

from gavel.sources.files import read_published
from gavel.sources.schemas import EVENT_SCHEMA
from gavel.streaming.ingest import ingest_events, read_landed, run_to_completion
from gavel.streaming.windows import error_burst_windows, interval_counts, start_complete_output

START = 1793383200000
DAY = 86_400_000


def batch(spark, tag, offsets):
    rows = [(f"{tag}{i}", "page_view", "u", START - 5 * DAY, START + o, "{}") for i, o in enumerate(offsets)]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def land(df, landing, name, scratch):
    df.coalesce(1).write.parquet(f"{scratch}/staged_{name}")
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(sorted(glob.glob(f"{scratch}/staged_{name}/*.parquet"))):
        os.replace(f, f"{landing}/{name}_{i}.parquet")


def test_ingest_restart_takes_each_file_once(spark, scratch):
    landing, table, ckpt, archive = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt", f"{scratch}/archive"
    first = batch(spark, "a", [0, 5, 5, 130_000])
    second = batch(spark, "b", [240_000, 240_001])
    land(first, landing, "one", scratch)
    run_to_completion(ingest_events(spark, landing, table, ckpt, archive_dir=archive))
    land(second, landing, "two", scratch)
    run_to_completion(ingest_events(spark, landing, table, ckpt, archive_dir=archive))
    run_to_completion(ingest_events(spark, landing, table, ckpt, archive_dir=archive))
    out = spark.read.parquet(table)
    assert out.count() == 6
    starts = sorted(r["interval_start"] for r in out.collect())
    assert starts == [START, START, START, START + 120_000, START + 240_000, START + 240_000]


def test_windowed_counts_complete_mode(spark, scratch):
    land(batch(spark, "a", [0, 1, 119_999, 120_000]), f"{scratch}/landing", "one", scratch)
    stream = read_landed(spark, f"{scratch}/landing", EVENT_SCHEMA)
    run_to_completion(start_complete_output(interval_counts(stream), f"{scratch}/out", f"{scratch}/ckpt"))
    got = sorted((r["rows"]) for r in read_published(spark, f"{scratch}/out").collect())
    assert got == [1, 3]


def test_burst_windows_slide_every_minute(spark, scratch):
    rows = [(f"e{i}", "api_error", "u", 0, START + o, '{"status":500}') for i, o in enumerate([0, 10_000, 20_000])]
    land(spark.createDataFrame(rows, EVENT_SCHEMA), f"{scratch}/landing", "one", scratch)
    stream = read_landed(spark, f"{scratch}/landing", EVENT_SCHEMA)
    run_to_completion(start_complete_output(error_burst_windows(stream), f"{scratch}/out", f"{scratch}/ckpt"))
    out = read_published(spark, f"{scratch}/out")
    assert out.count() == 5
    assert out.agg(F.min("errors")).first()[0] == 3


def test_malformed_landed_json_fails_the_stream(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    # A made-up record whose time is not a number.
    with open(f"{scratch}/landing/bad.json", "w") as f:
        f.write('{"insert_id":"x","time":"soon","processing_time":1}\n')
    q = ingest_events(spark, f"{scratch}/landing", f"{scratch}/t", f"{scratch}/c", fmt="json")
    with pytest.raises(Exception):
        run_to_completion(q)


def test_interval_trigger_takes_landed_files_while_running(spark, scratch):
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    land(batch(spark, "a", [0, 120_000]), landing, "one", scratch)
    q = ingest_events(spark, landing, table, ckpt, available_now=False)
    try:
        q.processAllAvailable()
        assert q.isActive
    finally:
        q.stop()
    assert q.exception() is None
    starts = sorted(r["interval_start"] for r in spark.read.parquet(table).collect())
    assert starts == [START, START + 120_000]
