"""Interval exports of the two analytics feeds.

Every 120 s the exporter takes the rows of one interval, stages them as JSON
lines under the interval's key, loads the staged rows into the feed table and
removes the staged object. Events are assigned by *processing* time, so an
event that arrives up to five days late is exported exactly once, in the
interval that processed it; profiles by their update time.

Tables are divided by ``interval_start`` and every load replaces its own
intervals in a single commit (see ``gavel.sources.segments``): re-running an
interval replaces its rows instead of appending duplicates, an interval that
has no rows any more is emptied, and other intervals are untouched. The same
commit stores the row count of every loaded interval, zero included.

Backfills, reloads and catch-up run a whole span as one job: one scan of the
feed with the span filter pushed into Parquet, and one write in the order of
the intervals. Rows are counted from what was written.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gavel.functions.times import (
    GRID_ORIGIN_MS,
    INTERVAL_MS,
    epoch_ms_label,
    interval_key,
    labelled_text_to_instant,
    minute_floor_ms,
)
from gavel.operators.intervals import (
    in_span,
    interval_grid,
    rows_per_interval,
    with_interval,
)
from gavel.session import run_dir
from gavel.sources.files import (
    attempt_path,
    delete_own_empty_folder,
    delete_own_path,
    load_ndjson,
    path_exists,
    stage_ndjson,
    with_retry,
)
from gavel.sources.schemas import EVENT_SCHEMA, EXPORTED_PEOPLE_SCHEMA
from gavel.sources.segments import ROWS, Load, Span, gaps, merge_segments, read_segments, segments, within
from gavel.sources.tables import Tables

log = logging.getLogger("gavel")

EVENTS = "events"
PEOPLE = "people"
DEFAULT_EXECUTION_TIME = dt.datetime(2026, 10, 30, 18, 0, 28, 123456, tzinfo=dt.timezone.utc)
# The span the feeds were landed for: 2026-10-28 00:00 to 2026-11-04 00:00 UTC.
DEFAULT_SPAN = (GRID_ORIGIN_MS, 1_793_750_400_000)
# Events are processed into the catch-up example's table up to this instant
# (2026-10-29 00:00 UTC) before the stop.
DEFAULT_STOP_MS = 1_793_232_000_000

COUNTS = "counts"
COUNTS_SCHEMA = "interval_start bigint, rows bigint, loaded_at timestamp"
# Rows of one hour are written together.
CLUSTER_MS = 3_600_000


@dataclass(frozen=True)
class ExportInterval:
    """One export interval: ``[start_ms, end_ms)`` and its staging key."""

    start_ms: int
    end_ms: int
    key: str


def export_interval(execution_time: dt.datetime, feed: str, width_ms: int = INTERVAL_MS) -> ExportInterval:
    """Interval of an execution time: floored to the whole minute, ``width_ms``
    wide, keyed ``data/<UTC yyyyMMdd>-<feed>_interval-<start>``.

    Naive times are read as UTC. Starts fall on odd minutes too, so runs one
    minute apart overlap; pass execution times on the interval grid.
    """
    if execution_time.tzinfo is None:
        execution_time = execution_time.replace(tzinfo=dt.timezone.utc)
    utc = execution_time.astimezone(dt.timezone.utc)
    start = int(utc.replace(second=0, microsecond=0).timestamp()) * 1000
    return ExportInterval(start, start + width_ms, f"data/{utc:%Y%m%d}-{feed}_interval-{start}")


# --------------------------------------------------------------------------
# Row shaping
# --------------------------------------------------------------------------


def profile_reshape(people: DataFrame, *extra: str) -> DataFrame:
    """The five exported profile fields (then any ``extra`` columns); times
    become zone-labelled text.

    ``properties`` is JSON text already and passes through unchanged.
    """
    return people.select(
        "distinct_id",
        epoch_ms_label("last_seen").alias("last_seen"),
        "properties",
        epoch_ms_label("time").alias("time"),
        "labels",
        *extra,
    )


def profile_time_labels(people: DataFrame) -> DataFrame:
    return people.select(
        "distinct_id",
        "time",
        epoch_ms_label("time").alias("time_labelled"),
        epoch_ms_label("time", "Z").alias("time_utc"),
    )


def labelled_time_parse(people: DataFrame) -> DataFrame:
    """Reads the zone-labelled export text of each non-null profile time back
    as an instant, the way the profile load types it."""
    labelled = people.filter(F.col("time").isNotNull()).select(
        "distinct_id", epoch_ms_label("time").alias("time_labelled")
    )
    return labelled.select("distinct_id", "time_labelled", labelled_text_to_instant("time_labelled").alias("time_instant"))


def interval_bounds(events: DataFrame) -> DataFrame:
    """Interval start, exclusive end and staging key of each distinct
    processing time taken as an execution time."""
    ms = events.select(F.col("processing_time").alias("execution_ms")).distinct()
    start = minute_floor_ms("execution_ms")
    return ms.select(
        "execution_ms",
        start.alias("interval_start"),
        (start + F.lit(INTERVAL_MS)).alias("interval_end"),
        interval_key("execution_ms", start, EVENTS).alias("interval_key"),
    )


# --------------------------------------------------------------------------
# Feed tables
# --------------------------------------------------------------------------


def _in_table(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("interval_start", LongType())])


def events_table(spark: SparkSession, table_path: str, spans: list[Span] | None = None) -> DataFrame:
    """The exported events, with the key under which each one's interval is staged; with ``spans``, those of these intervals."""
    rows = read_segments(spark, table_path, "interval_start", _in_table(EVENT_SCHEMA), spans)
    return rows.withColumn("interval_key", interval_key("interval_start", "interval_start", EVENTS))


def people_table(spark: SparkSession, table_path: str, spans: list[Span] | None = None) -> DataFrame:
    """The exported profile records."""
    return read_segments(spark, table_path, "interval_start", _in_table(EXPORTED_PEOPLE_SCHEMA), spans)


def load_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows and time of the latest load of every interval loaded so far, zero rows included."""
    return read_segments(spark, table_path, "interval_start", COUNTS_SCHEMA, table=COUNTS)


def missing_spans(spark: SparkSession, table_path: str, start_ms: int, end_ms: int, width_ms: int = INTERVAL_MS) -> list[Span]:
    """The stretches of intervals in ``[start_ms, end_ms)`` that were never loaded."""
    found = gaps(segments(spark, table_path), start_ms, end_ms)
    on_grid = [(start_ms - (start_ms - lo) // width_ms * width_ms, hi) for lo, hi in found]
    return [(lo, hi) for lo, hi in on_grid if lo < hi]


def compact_table(spark: SparkSession, table_path: str, feed: str, start_ms: int, end_ms: int, width_ms: int = INTERVAL_MS) -> None:
    """Writes the intervals of a span as one stretch of large files, for instance each past day once."""
    schema = EVENT_SCHEMA if feed == EVENTS else EXPORTED_PEOPLE_SCHEMA
    schemas = {ROWS: _in_table(schema), COUNTS: COUNTS_SCHEMA}
    merge_segments(spark, table_path, "interval_start", schemas, start_ms, end_ms, width_ms)


def load_intervals(rows: DataFrame, table_path: str, feed: str, spans: list[Span], width_ms: int) -> int:
    """Puts the rows in place of the spans' intervals and counts them, in one commit. Returns their number."""
    load = Load(rows.sparkSession, table_path, spans)
    written = load.write(rows)
    counts = written.groupBy("interval_start").agg(F.count("*").alias("rows"))
    grid = interval_grid(rows.sparkSession, spans[0][0], spans[-1][1], width_ms).where(within("interval_start", spans))
    counts = grid.join(counts, "interval_start", "left").select(
        "interval_start", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), F.current_timestamp().alias("loaded_at")
    )
    total = load.write(counts, COUNTS).agg(F.sum("rows")).first()[0] or 0
    load.commit()
    log.info("%s: %d rows loaded into %s", feed, total, table_path)
    return total


# --------------------------------------------------------------------------
# One interval
# --------------------------------------------------------------------------


def _export(
    spark: SparkSession,
    rows: DataFrame,
    interval: ExportInterval,
    staged_schema: StructType,
    staging_root: str,
    table_path: str,
    feed: str,
    retries: int,
) -> int:
    key_path = f"{staging_root.rstrip('/')}/{interval.key}"
    made_key_folder = not path_exists(spark, key_path)

    def stage() -> str:
        path = attempt_path(key_path)
        try:
            stage_ndjson(rows, path)
        except Exception:
            # The attempt folder is new, so whatever a failed write left there is its own.
            if path_exists(spark, path):
                delete_own_path(spark, path)
            raise
        return path

    staged_path = with_retry(stage, retries, f"stage {interval.key}")

    def load() -> int:
        staged = load_ndjson(spark, staged_path, staged_schema).withColumn(
            "interval_start", F.lit(interval.start_ms).cast("bigint")
        )
        # Intervals of runs off the grid overlap; each replaces only its own rows.
        return load_intervals(staged, table_path, feed, [(interval.start_ms, interval.start_ms + 1)], INTERVAL_MS)

    loaded = with_retry(load, retries, f"load {interval.key}")
    with_retry(lambda: delete_own_path(spark, staged_path), retries, f"clean {interval.key}")
    if made_key_folder:
        delete_own_empty_folder(spark, key_path)
    log.info("%s: retrieved %d records for interval %d", feed, loaded, interval.start_ms)
    return loaded


def export_events_interval(
    events: DataFrame,
    execution_time: dt.datetime,
    table_path: str,
    staging_root: str,
    retries: int = 1,
) -> int:
    """Exports the events *processed* in the interval of ``execution_time``.

    Returns the number of rows loaded (zero included, also logged).
    """
    interval = export_interval(execution_time, EVENTS)
    rows = in_span(events.select(*EVENT_SCHEMA.fieldNames()), "processing_time", interval.start_ms, interval.end_ms)
    return _export(events.sparkSession, rows, interval, EVENT_SCHEMA, staging_root, table_path, EVENTS, retries)


def export_people_interval(
    people: DataFrame,
    execution_time: dt.datetime,
    table_path: str,
    staging_root: str,
    retries: int = 1,
) -> int:
    """Exports the profiles whose ``time`` is in the interval of ``execution_time``,
    as zone-labelled records. Returns the number of rows loaded."""
    interval = export_interval(execution_time, PEOPLE)
    rows = profile_reshape(in_span(people, "time", interval.start_ms, interval.end_ms))
    return _export(
        people.sparkSession, rows, interval, EXPORTED_PEOPLE_SCHEMA, staging_root, table_path, PEOPLE, retries
    )


def events_table_interval(spark: SparkSession, table_path: str, start_ms: int) -> DataFrame:
    """The events of one interval. Only the folder that serves it is listed, however many the table has."""
    return events_table(spark, table_path, [(start_ms, start_ms + 1)]).drop("interval_key")


def people_table_interval(spark: SparkSession, table_path: str, start_ms: int) -> DataFrame:
    return people_table(spark, table_path, [(start_ms, start_ms + 1)]).drop("interval_start")


def stage_roundtrip(events: DataFrame, execution_time: dt.datetime, staging_root: str) -> DataFrame:
    """Stages an interval's events as JSON lines and loads them back under the
    declared schema, failing on a malformed record."""
    interval = export_interval(execution_time, EVENTS)
    rows = in_span(events.select(*EVENT_SCHEMA.fieldNames()), "processing_time", interval.start_ms, interval.end_ms)
    key_path = attempt_path(f"{staging_root.rstrip('/')}/{interval.key}")
    stage_ndjson(rows, key_path)
    return load_ndjson(events.sparkSession, key_path, EVENT_SCHEMA)


# --------------------------------------------------------------------------
# Spans: backfill and catch-up
# --------------------------------------------------------------------------


def _load_spans(rows: DataFrame, ms_col: str, table_path: str, feed: str, spans: list[Span], width_ms: int) -> int:
    """Loads the rows of whole intervals, so written that those of an interval lie together."""
    placed = with_interval(rows.where(within(ms_col, spans)), ms_col, width_ms, spans[0][0])
    placed = profile_reshape(placed, "interval_start") if feed == PEOPLE else placed
    by_hour = placed.withColumn("_hour", F.floor(F.col("interval_start") / CLUSTER_MS)).hint("rebalance", F.col("_hour"))
    # Adaptive execution divides busy hours and joins quiet ones.
    return load_intervals(by_hour.drop("_hour").sortWithinPartitions("interval_start"), table_path, feed, spans, width_ms)


def backfill_events(
    events: DataFrame, table_path: str, start_ms: int, end_ms: int, width_ms: int = INTERVAL_MS
) -> int:
    """Exports every interval of ``[start_ms, end_ms)`` by processing time in one job.

    The whole span changes in one commit: a run that stops at any point leaves
    it as it was, and running it again replaces it. Intervals of the span
    without rows are empty afterwards, also if they had some before, so this
    reloads a span from a corrected feed as well.
    """
    rows = events.select(*EVENT_SCHEMA.fieldNames())
    return _load_spans(rows, "processing_time", table_path, EVENTS, [(start_ms, end_ms)], width_ms)


def backfill_people(
    people: DataFrame, table_path: str, start_ms: int, end_ms: int, width_ms: int = INTERVAL_MS
) -> int:
    """Exports every interval of the span from the profile feed in one job and one commit."""
    return _load_spans(people, "time", table_path, PEOPLE, [(start_ms, end_ms)], width_ms)


def catch_up_events(
    events: DataFrame, table_path: str, start_ms: int, end_ms: int, width_ms: int = INTERVAL_MS
) -> DataFrame:
    """Loads only the intervals of the span that the table has not loaded yet, in one commit.

    They are known from the table's list of segments, so no loaded row or count
    is read. Returns the rows this run added.
    """
    spark = events.sparkSession
    todo = missing_spans(spark, table_path, start_ms, end_ms, width_ms)
    if todo:
        _load_spans(events.select(*EVENT_SCHEMA.fieldNames()), "processing_time", table_path, EVENTS, todo, width_ms)
    return events_table(spark, table_path, todo)


def export_load_report(
    events: DataFrame, people: DataFrame, start_ms: int, end_ms: int, width_ms: int = INTERVAL_MS
) -> DataFrame:
    """Rows each feed's export loads per interval of the span, zero included:
    events by processing time, profiles by update time."""
    ev = rows_per_interval(events.select("processing_time"), "processing_time", start_ms, end_ms, width_ms)
    pp = rows_per_interval(people.select("time"), "time", start_ms, end_ms, width_ms)
    return ev.select(F.lit(EVENTS).alias("feed"), "interval_start", "rows").unionByName(
        pp.select(F.lit(PEOPLE).alias("feed"), "interval_start", "rows")
    )


# --------------------------------------------------------------------------
# Jobs over a directory of tables: (spark, base_dir) -> DataFrame
# --------------------------------------------------------------------------


def profile_reshape_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_reshape(Tables(spark, base_dir)["people"])


def profiles_in_interval_query(spark: SparkSession, base_dir: str) -> DataFrame:
    interval = export_interval(DEFAULT_EXECUTION_TIME, PEOPLE)
    people = Tables(spark, base_dir)["people"].select(*["distinct_id", "time", "last_seen", "properties", "labels"])
    return in_span(people, "time", interval.start_ms, interval.end_ms)


def profile_time_labels_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_time_labels(Tables(spark, base_dir)["people"])


def labelled_time_parse_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return labelled_time_parse(Tables(spark, base_dir)["people"])


def interval_bounds_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return interval_bounds(Tables(spark, base_dir)["raw_events"])


def events_export_query(spark: SparkSession, base_dir: str) -> DataFrame:
    root = run_dir(spark, "events_export")
    table = f"{root}/events"
    export_events_interval(Tables(spark, base_dir)["raw_events"], DEFAULT_EXECUTION_TIME, table, f"{root}/staging")
    return events_table_interval(spark, table, export_interval(DEFAULT_EXECUTION_TIME, EVENTS).start_ms)


def people_export_query(spark: SparkSession, base_dir: str) -> DataFrame:
    root = run_dir(spark, "people_export")
    table = f"{root}/people"
    export_people_interval(Tables(spark, base_dir)["people"], DEFAULT_EXECUTION_TIME, table, f"{root}/staging")
    return people_table_interval(spark, table, export_interval(DEFAULT_EXECUTION_TIME, PEOPLE).start_ms)


def _replay_times() -> list[dt.datetime]:
    e = DEFAULT_EXECUTION_TIME
    return [e, e + dt.timedelta(milliseconds=INTERVAL_MS), e]


def events_export_replay_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exports E, E + 120 s, then E again into one table and returns the table."""
    root = run_dir(spark, "events_export_replay")
    table = f"{root}/events"
    events = Tables(spark, base_dir)["raw_events"]
    for e in _replay_times():
        export_events_interval(events, e, table, f"{root}/staging")
    return events_table(spark, table).drop("interval_key")


def people_export_replay_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exports profiles of E, E + 120 s, then E again into one table."""
    root = run_dir(spark, "people_export_replay")
    table = f"{root}/people"
    people = Tables(spark, base_dir)["people"]
    for e in _replay_times():
        export_people_interval(people, e, table, f"{root}/staging")
    return people_table(spark, table).drop("interval_start")


def event_stage_roundtrip_query(spark: SparkSession, base_dir: str) -> DataFrame:
    root = run_dir(spark, "event_stage_roundtrip")
    return stage_roundtrip(Tables(spark, base_dir)["raw_events"], DEFAULT_EXECUTION_TIME, root)


def events_backfill_query(spark: SparkSession, base_dir: str) -> DataFrame:
    root = run_dir(spark, "events_backfill")
    table = f"{root}/events"
    backfill_events(Tables(spark, base_dir)["raw_events"], table, *DEFAULT_SPAN)
    return events_table(spark, table)


def people_backfill_query(spark: SparkSession, base_dir: str) -> DataFrame:
    root = run_dir(spark, "people_backfill")
    table = f"{root}/people"
    backfill_people(Tables(spark, base_dir)["people"], table, *DEFAULT_SPAN)
    return people_table(spark, table)


def export_load_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return export_load_report(t["raw_events"], t["people"], *DEFAULT_SPAN)

