"""Streaming windowed counts over the event feed, in complete output mode.

Windows run over processing time read as a UTC instant. The state holds one
count per window, so it grows with the number of windows (720 a day for
120-second windows), not with the number of events; counts are merged
partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gavel.plans.monitoring import BURST_THRESHOLD, is_server_error
from gavel.session import run_dir
from gavel.sources.files import delete_own_path, is_folder, publish_table, read_published
from gavel.sources.schemas import EVENT_SCHEMA
from gavel.sources.tables import table_path
from gavel.streaming.ingest import read_landed, run_to_completion

# 120-second windows are aligned to the epoch, and so to every whole
# 120-second grid such as 2026-10-28 00:00 UTC.
INTERVAL = "120 seconds"


def _instant(ms_col: str):
    return F.timestamp_millis(F.col(ms_col))


def interval_counts(events: DataFrame) -> DataFrame:
    """Rows per tumbling 120-second processing-time window."""
    return (
        events.groupBy(F.window(_instant("processing_time"), INTERVAL).alias("w"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows")
    )


def error_burst_windows(events: DataFrame, threshold: int = BURST_THRESHOLD) -> DataFrame:
    """Sliding five-minute windows, one starting every minute, holding at least
    ``threshold`` server errors. A burst spread across window edges can go
    unreported; the batch alert checks every error's own trailing window."""
    return (
        events.filter(is_server_error())
        .groupBy(F.window(_instant("processing_time"), "5 minutes", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("errors"))
        .filter(F.col("errors") >= F.lit(threshold))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "errors")
    )


def start_complete_output(result: DataFrame, output_path: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Runs ``result`` in complete mode; every batch publishes the full current
    result at ``output_path`` (see ``read_published``).

    Readers keep the previous result until a batch is complete. The one before
    that is removed if this run made it.
    """
    made: list[str] = []

    def publish(batch: DataFrame, _batch_id: int) -> None:
        made.append(publish_table(batch, output_path, "stream_result")[1])
        if len(made) > 2:
            delete_own_path(batch.sparkSession, made.pop(0))

    writer = result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=INTERVAL)
    return writer.start()


def stream_feed_table(spark: SparkSession, base_dir: str, table: str = "raw_events") -> DataFrame:
    """The feed's table in ``base_dir``, one Parquet file or a folder of them, read as a stream (read only)."""
    path = table_path(base_dir, table)
    if is_folder(spark, path):
        return read_landed(spark, path, EVENT_SCHEMA, "parquet")
    return read_landed(spark, base_dir, EVENT_SCHEMA, "parquet", path_glob=f"{table}.parquet")


# --------------------------------------------------------------------------
# Jobs over a directory of tables: (spark, base_dir) -> DataFrame
# --------------------------------------------------------------------------


def _run_complete(spark: SparkSession, result: DataFrame, job: str, empty_schema: str) -> DataFrame:
    root = run_dir(spark, job)
    run_to_completion(start_complete_output(result, f"{root}/result", f"{root}/checkpoint"))
    found = read_published(spark, f"{root}/result")
    return spark.createDataFrame([], empty_schema) if found is None else found


def interval_counts_stream_query(spark: SparkSession, base_dir: str) -> DataFrame:
    result = interval_counts(stream_feed_table(spark, base_dir))
    return _run_complete(spark, result, "interval_counts_stream", "window_start timestamp, window_end timestamp, rows bigint")


def error_burst_stream_query(spark: SparkSession, base_dir: str) -> DataFrame:
    result = error_burst_windows(stream_feed_table(spark, base_dir))
    return _run_complete(spark, result, "error_burst_stream", "window_start timestamp, window_end timestamp, errors bigint")
