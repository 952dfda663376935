"""Data checks on the event feed: server-error bursts, intervals that
delivered nothing, and how late events arrive.

Event ``time`` is a New York wall-clock reading stored as epoch ms, while
``processing_time`` is true UTC epoch ms; lateness compares the two after
reading ``time`` back as an instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.times import grid_start, utc_reading_of_ms, wall_ms_to_epoch_ms
from gavel.operators.alerts import bursts
from gavel.operators.intervals import empty_intervals
from gavel.plans.exports import DEFAULT_SPAN
from gavel.sources.tables import Tables

# Server errors: an api_error event whose properties carry this status.
ERROR_EVENT = "api_error"
ERROR_STATUS = 500
# Alert when this many errors fall within this trailing window.
BURST_WINDOW_MS = 300_000
BURST_THRESHOLD = 3
LATE_AFTER_MS = 86_400_000
LATENESS_QUANTILES = [0.5, 0.9, 0.99]


def is_server_error(status: int = ERROR_STATUS) -> Column:
    """``event`` is exactly ``api_error`` and ``properties.status`` is the number
    ``status`` (a string ``"500"`` or another code does not count)."""
    parsed = F.from_json(F.col("properties"), "status DOUBLE")
    hit = (F.col("event") == F.lit(ERROR_EVENT)) & (parsed.getField("status") == F.lit(float(status)))
    return F.coalesce(hit, F.lit(False))


def lateness_ms() -> Column:
    """Processing time minus the instant of the New York event time, in ms."""
    return (F.col("processing_time") - wall_ms_to_epoch_ms(F.col("time"))).cast("bigint")


def server_errors(events: DataFrame) -> DataFrame:
    return events.filter(is_server_error()).select("insert_id", "distinct_id", "processing_time")


def error_burst_alert(events: DataFrame) -> DataFrame:
    """Every server error with 3 or more errors in the 5 minutes up to it."""
    errors = server_errors(events)
    return bursts(errors, "processing_time", BURST_WINDOW_MS, BURST_THRESHOLD, "errors_5m").select(
        "insert_id", "distinct_id", "processing_time", "errors_5m"
    )


def late_event_report(events: DataFrame) -> DataFrame:
    """Events processed more than a day after they happened."""
    return (
        events.withColumn("lateness_ms", lateness_ms())
        .filter(F.col("lateness_ms") > F.lit(LATE_AFTER_MS))
        .select(
            "insert_id",
            "event",
            "distinct_id",
            "time",
            "processing_time",
            "lateness_ms",
            grid_start(F.col("processing_time")).alias("interval_start"),
        )
    )


def event_lateness_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC processing date: row count, approximate lateness quantiles
    (rank error about ``n / accuracy``) and the exact maximum.

    Quantile sketches merge partially before the shuffle, so a day holding
    most rows costs one sketch per map task.
    """
    q = F.percentile_approx(lateness_ms(), LATENESS_QUANTILES, accuracy)
    daily = events.groupBy(F.to_date(utc_reading_of_ms("processing_time")).alias("processing_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        q.alias("_q"),
        F.max(lateness_ms()).alias("max_ms"),
    )
    return daily.select(
        "processing_date",
        "rows",
        F.col("_q")[0].cast("bigint").alias("p50_ms"),
        F.col("_q")[1].cast("bigint").alias("p90_ms"),
        F.col("_q")[2].cast("bigint").alias("p99_ms"),
        F.col("max_ms").cast("bigint").alias("max_ms"),
    )


def missing_interval_alert(events: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Export intervals of the span in which the event feed delivered nothing."""
    return empty_intervals(events.select("processing_time"), "processing_time", start_ms, end_ms)


# --------------------------------------------------------------------------
# Jobs over a directory of tables: (spark, base_dir) -> DataFrame
# --------------------------------------------------------------------------


def error_burst_alert_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return error_burst_alert(Tables(spark, base_dir)["raw_events"])


def late_event_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_event_report(Tables(spark, base_dir)["raw_events"])


def event_lateness_quantiles_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_lateness_quantiles(Tables(spark, base_dir)["raw_events"])


def missing_interval_alert_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_interval_alert(Tables(spark, base_dir)["raw_events"], *DEFAULT_SPAN)
