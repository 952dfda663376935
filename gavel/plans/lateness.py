"""How late events arrive, over any number of days, from small summaries that are stored once per export interval.

A summary holds the row count, the greatest lateness and a quantile sketch.
Sketches of intervals merge into those of days, weeks or months, so a report
over a year reads some kilobytes per interval and no event. An interval that is
loaded again is summarised again, and no other changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.times import INTERVAL_MS, utc_reading_of_ms
from gavel.operators.intervals import in_span, with_interval
from gavel.plans.monitoring import LATENESS_QUANTILES, lateness_ms
from gavel.session import run_dir
from gavel.sources.segments import Span, read_segments, replace_spans
from gavel.sources.tables import Tables

SUMMARY_SCHEMA = "interval_start bigint, rows bigint, max_ms bigint, sketch binary"
# Values that a sketch keeps on its widest level. With 500, quantiles are off by less than 0.01 n in rank.
SKETCH_SIZE = 500


def store_lateness(events: DataFrame, path: str, start_ms: int, end_ms: int) -> None:
    """Summarises the events processed in a span of whole intervals, in place of the summaries stored there.

    Events without a time or a processing time have no lateness and are left out.
    """
    late = with_interval(in_span(events, "processing_time", start_ms, end_ms), "processing_time")
    late = late.select("interval_start", lateness_ms().alias("late")).where("late IS NOT NULL")
    found = late.groupBy("interval_start").agg(
        F.count("*").alias("rows"), F.max("late").alias("max_ms"), F.kll_sketch_agg_bigint("late", SKETCH_SIZE).alias("sketch")
    )
    replace_spans(found.hint("rebalance").sortWithinPartitions("interval_start"), path, [(start_ms, end_ms)])


def lateness_report(spark: SparkSession, path: str, period: str = "day", spans: list[Span] | None = None) -> DataFrame:
    """Row count, approximate quantiles and exact maximum of lateness per UTC ``day``, ``week`` (from Monday) or ``month``.

    With ``spans``, only the intervals that start in them count.
    """
    stored = read_segments(spark, path, "interval_start", SUMMARY_SCHEMA, spans)
    date = F.to_date(utc_reading_of_ms("interval_start"))
    merged = stored.groupBy((date if period == "day" else F.trunc(date, period)).alias("period_start")).agg(
        F.sum("rows").alias("rows"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"), F.max("max_ms").alias("max_ms")
    )
    quantiles = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(f"p{q * 100:.0f}_ms") for q in LATENESS_QUANTILES]
    return merged.select(F.lit(period).alias("period"), "period_start", "rows", *quantiles, "max_ms")


def lateness_periods_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summarises all events once, then reports their lateness per day and per week from the summaries."""
    path = f"{run_dir(spark, 'lateness_periods')}/lateness"
    events = Tables(spark, base_dir)["raw_events"]
    first, last = with_interval(events, "processing_time").agg(F.min("interval_start"), F.max("interval_start")).first()
    if first is not None:
        store_lateness(events, path, first, last + INTERVAL_MS)
    return lateness_report(spark, path, "day").unionByName(lateness_report(spark, path, "week"))
