"""Time-zone readings and interval arithmetic on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from gavel.functions.times import (
    epoch_ms_label,
    grid_start,
    interval_key,
    labelled_text_to_instant,
    local_date,
    local_reading,
    minute_floor_ms,
    wall_ms_to_epoch_ms,
)
from gavel.plans.exports import export_interval

UTC = dt.timezone.utc


def ms(*args):
    return int(dt.datetime(*args, tzinfo=UTC).timestamp() * 1000)


def test_local_reading_independent_of_session_zone(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, 4, 59, 59, tzinfo=UTC),), (dt.datetime(2024, 1, 2, 5, 0, 0, tzinfo=UTC),), (None,)],
        "t timestamp",
    )
    results = []
    for zone in ["UTC", "Asia/Tokyo", "America/Los_Angeles"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        results.append([tuple(r) for r in df.select(local_reading("t").alias("r"), local_date("t").alias("d")).collect()])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
    assert results[0] == [
        (dt.datetime(2024, 1, 1, 23, 59, 59), dt.date(2024, 1, 1)),
        (dt.datetime(2024, 1, 2, 0, 0, 0), dt.date(2024, 1, 2)),
        (None, None),
    ]


def test_repeated_autumn_hour_compares_readings(spark):
    # 05:30 UTC is 01:30 EDT; 06:10 UTC is 01:10 EST: the earlier instant reads later.
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 11, 3, 5, 30, tzinfo=UTC)), (1, dt.datetime(2024, 11, 3, 6, 10, tzinfo=UTC))],
        "k int, t timestamp",
    )
    top = df.groupBy("k").agg(F.max(local_reading("t")).alias("m")).first()["m"]
    assert top == dt.datetime(2024, 11, 3, 1, 30)


def test_epoch_labels_and_parse(spark):
    df = spark.createDataFrame([(1544400028123,), (None,), (ms(2026, 11, 1, 1, 30),)], "t bigint")
    out = df.select(
        epoch_ms_label("t").alias("label"),
        epoch_ms_label("t", "Z").alias("utc"),
        labelled_text_to_instant(epoch_ms_label("t")).alias("instant"),
        wall_ms_to_epoch_ms("t").alias("true_ms"),
    ).collect()
    assert out[0]["label"] == "2018-12-10T00:00:28.123 America/New_York"
    assert out[0]["utc"] == "2018-12-10T00:00:28.123Z"
    assert out[0]["instant"] == dt.datetime(2018, 12, 10, 5, 0, 28, 123000)
    assert out[0]["true_ms"] == ms(2018, 12, 10, 5, 0, 28) + 123
    assert out[1]["label"] is None and out[1]["instant"] is None
    # The repeated hour takes the earlier instant (daylight time, UTC-4).
    assert out[2]["instant"] == dt.datetime(2026, 11, 1, 5, 30)
    assert out[2]["true_ms"] == ms(2026, 11, 1, 5, 30)


def test_interval_bounds_follow_minute_floor():
    first = export_interval(dt.datetime(2018, 12, 10, 0, 0, 28, 123456), "events")
    assert (first.start_ms, first.end_ms) == (1544400000000, 1544400120000)
    assert first.key == "data/20181210-events_interval-1544400000000"
    odd = export_interval(dt.datetime(2018, 12, 10, 0, 1, 28), "people")
    assert (odd.start_ms, odd.end_ms) == (1544400060000, 1544400180000)


def test_interval_columns(spark):
    df = spark.createDataFrame([(1544400028123,), (1793145600000,), (1793145719999,), (1793145720000,)], "t bigint")
    out = df.select(
        minute_floor_ms("t").alias("m"), grid_start("t").alias("g"), interval_key("t", minute_floor_ms("t"), "events").alias("k")
    ).collect()
    assert out[0]["m"] == 1544400000000
    assert out[0]["k"] == "data/20181210-events_interval-1544400000000"
    assert [r["g"] for r in out[1:]] == [1793145600000, 1793145600000, 1793145720000]
    assert (out[0]["g"] - 1793145600000) % 120000 == 0
