"""Alerts that are raised while a stream runs: server errors in bursts, and export runs that stay silent."""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gavel.functions.times import INTERVAL_MS
from gavel.operators.alerts import bursts, counts_per_ms
from gavel.plans.monitoring import BURST_THRESHOLD, BURST_WINDOW_MS, server_errors
from gavel.sources.segments import Load, read_segments, segments

# --------------------------------------------------------------------------
# Bursts of server errors
# --------------------------------------------------------------------------

BATCH = "batch_id"
RECENT = "recent"
RECENT_SCHEMA = f"processing_time bigint, rows bigint, {BATCH} bigint"
BURST_SCHEMA = f"insert_id string, distinct_id string, processing_time bigint, errors_5m bigint, {BATCH} bigint"


def burst_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts raised so far, one row per server error that was part of a burst."""
    return read_segments(spark, path, BATCH, BURST_SCHEMA).drop(BATCH)


def start_burst_alerts(
    events: DataFrame,
    path: str,
    checkpoint_dir: str,
    available_now: bool = False,
    trigger_interval: str = "10 seconds",
    width_ms: int = BURST_WINDOW_MS,
    threshold: int = BURST_THRESHOLD,
) -> StreamingQuery:
    """Reports every server error with ``threshold`` or more errors in the ``width_ms`` up to it, as it arrives.

    Events have to arrive in the order of their processing time, those of one
    millisecond together. Each batch is counted together with the errors of the
    last minutes before it, which are kept as one count per millisecond. So no
    burst is missed because it spans two batches, and what is remembered has a
    fixed greatest size, however many errors come. A batch's alerts and the
    counts after it are one commit under the batch's number: a batch that is
    run again after a stop starts from the same counts and replaces its own
    alerts, so that none is lost or raised twice.
    """

    def report(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        errors = server_errors(batch).persist()
        try:
            newest = errors.agg(F.max("processing_time")).first()[0]
            if newest is None:
                return
            per_ms = counts_per_ms(errors, "processing_time")
            earlier = [s for s in segments(spark, path) if s.lo < batch_id]
            if earlier:
                known = read_segments(spark, path, BATCH, RECENT_SCHEMA, [(earlier[-1].lo, earlier[-1].hi)], RECENT)
                both = per_ms.unionByName(known.drop(BATCH))
                per_ms = both.groupBy("processing_time").agg(F.sum("rows").alias("rows"))
            number = F.lit(batch_id).cast("bigint").alias(BATCH)
            load = Load(spark, path, [(batch_id, batch_id + 1)])
            load.write(bursts(errors, "processing_time", width_ms, threshold, "errors_5m", per_ms).select(
                "insert_id", "distinct_id", "processing_time", "errors_5m", number
            ))
            load.write(per_ms.where(F.col("processing_time") >= newest - width_ms).select("*", number), RECENT)
            load.commit()
        finally:
            errors.unpersist()

    writer = events.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(report)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)).start()


# --------------------------------------------------------------------------
# Export runs that never report
# --------------------------------------------------------------------------

# What an export run reports once it has loaded its interval: the number of rows, zero included.
REPORT_SCHEMA = "feed string, interval_start bigint, rows bigint"
MISSING_SCHEMA = "feed string, interval_start bigint, interval_end bigint"


def register_feeds(spark: SparkSession, feeds: Sequence[str], first_interval_ms: int, landing_dir: str) -> None:
    """Lands an opening entry per feed, so that a feed that never reports is missed as well."""
    rows = [(feed, first_interval_ms - 1, None) for feed in feeds]
    spark.createDataFrame(rows, REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(landing_dir)


def settle(due: int, seen: Iterable[int], until: int, width_ms: int) -> tuple[int, list[int], list[int]]:
    """Decides on all intervals before ``until``: the next one due, the later ones seen already, and those missing."""
    known = set(seen)
    until = max(until, due)
    missing = [start for start in range(due, until, width_ms) if start not in known]
    due += -(-(until - due) // width_ms) * width_ms
    return due, sorted(start for start in known if start >= due), missing


def missing_reports(
    reports: DataFrame,
    end_ms: int | None = None,
    patience_ms: int = 300_000,
    disorder_ms: int = 600_000,
    width_ms: int = INTERVAL_MS,
) -> DataFrame:
    """Every interval whose export run has not reported, once, from a stream of reports (``REPORT_SCHEMA``).

    A run counts as missing when the feed reports an interval ``disorder_ms``
    later. If nothing arrives from a feed for ``patience_ms``, a timer finds
    what is overdue by then, and goes on doing so while the feed stays silent.
    The feeds have to be registered (see ``register_feeds``). With ``end_ms``
    the watch ends there. Per feed, the state holds the next interval due and
    the reports that came early.
    """

    def watch(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        due, seen = state.get if state.exists else (None, [])
        starts = [int(start) for batch in batches for start in batch["interval_start"]]
        if due is None:
            if not starts:
                return
            due = min(starts) + 1  # the opening entry lies just before the first interval
        if state.hasTimedOut:
            until = state.getCurrentProcessingTimeMs() - patience_ms - width_ms + 1
        else:
            until = max(starts) - disorder_ms
        due, seen, missing = settle(due, [*seen, *starts], until if end_ms is None else min(until, end_ms), width_ms)
        if end_ms is not None and due >= end_ms:
            state.remove()
        else:
            state.update((due, seen))
            state.setTimeoutDuration(width_ms if state.hasTimedOut else patience_ms)
        yield pd.DataFrame({"feed": key[0], "interval_start": missing, "interval_end": [m + width_ms for m in missing]})

    return reports.groupBy("feed").applyInPandasWithState(
        watch, MISSING_SCHEMA, "due bigint, seen array<bigint>", "append", GroupStateTimeout.ProcessingTimeTimeout
    )


def start_missing_report_alerts(missing: DataFrame, path: str, checkpoint_dir: str, trigger_interval: str = "10 seconds") -> StreamingQuery:
    """Appends the missing runs to the Parquet table at ``path`` as they are found."""
    writer = missing.writeStream.format("parquet").outputMode("append").option("path", path)
    return writer.option("checkpointLocation", checkpoint_dir).trigger(processingTime=trigger_interval).start()


def wait_until_settled(query: StreamingQuery, timeout_s: float = 600) -> None:
    """Waits until a watch with an end has decided on every interval, then stops the query."""
    deadline = time.monotonic() + timeout_s
    try:
        while time.monotonic() < deadline:
            if query.exception() is not None:
                raise query.exception()
            done = query.lastProgress
            if done and done["stateOperators"] and done["stateOperators"][0]["numRowsTotal"] == 0:
                return
            time.sleep(0.5)
        raise TimeoutError(f"the watch was not settled within {timeout_s} seconds")
    finally:
        query.stop()
