"""A stream that stores every event once, however often its sender delivers it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from gavel.functions.times import INTERVAL_MS
from gavel.operators.intervals import with_interval
from gavel.plans.activity import SAME_EVENT, events_deduplicated
from gavel.sources.schemas import EVENT_SCHEMA, INTERVAL_COLUMN
from gavel.sources.segments import ROWS, Load, merge_segments, read_segments
from gavel.streaming.ingest import EXPORT_TRIGGER

BATCH = "batch_id"
STORED_SCHEMA = StructType([*EVENT_SCHEMA.fields, StructField(INTERVAL_COLUMN, LongType()), StructField(BATCH, LongType())])
DAY_MS = 86_400_000


def single_events(spark: SparkSession, path: str) -> DataFrame:
    """The events stored so far, each with the start of its interval."""
    return read_segments(spark, path, INTERVAL_COLUMN, STORED_SCHEMA).drop(BATCH)


def start_single_events(
    events: DataFrame,
    path: str,
    checkpoint_dir: str,
    available_now: bool = False,
    trigger_interval: str = EXPORT_TRIGGER,
    memory_ms: int = DAY_MS,
) -> StreamingQuery:
    """Stores the first delivery of every event in the table at ``path``, divided by processing interval.

    Events have to arrive in the order of their processing time, those of one
    millisecond together. An event's own time plays no part, so none is dropped
    for being late. A delivery is compared with the events stored in the
    ``memory_ms`` before its batch; one that comes later still may be stored
    again. The table itself is that memory: a batch reads the identifying
    columns of its latest intervals and nothing older, and no other state grows
    or has to be restored.

    A batch is one commit, together with what earlier batches stored in the
    same intervals. One that is run again after a stop leaves out its own
    former rows, so that nothing is lost or doubled.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = batch.select(*EVENT_SCHEMA.fieldNames()).persist()
        try:
            bounds = with_interval(arrived, "processing_time").agg(F.min(INTERVAL_COLUMN), F.max(INTERVAL_COLUMN)).first()
            if bounds[0] is None:
                return
            spans = [(bounds[0], bounds[1] + 1)]

            def stored_since(start: int) -> DataFrame:
                rows = read_segments(spark, path, INTERVAL_COLUMN, STORED_SCHEMA, [(start, bounds[1] + 1)])
                return rows.where(F.col(BATCH) < batch_id)

            new = events_deduplicated(arrived).drop("deliveries").alias("new")
            recent = stored_since(bounds[0] - memory_ms).where("insert_id IS NOT NULL").select(*SAME_EVENT).alias("recent")
            same = [F.col("new.insert_id") == F.col("recent.insert_id")]
            same += [F.col(f"new.{name}").eqNullSafe(F.col(f"recent.{name}")) for name in SAME_EVENT[1:]]
            new = with_interval(new.join(recent, same, "left_anti"), "processing_time")
            rows = new.withColumn(BATCH, F.lit(batch_id).cast("bigint")).unionByName(stored_since(bounds[0]))
            load = Load(spark, path, spans)
            load.write(rows.hint("rebalance", F.col(INTERVAL_COLUMN)).sortWithinPartitions(INTERVAL_COLUMN))
            load.commit()
        finally:
            arrived.unpersist()

    writer = events.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(store)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)).start()


def compact_single_events(spark: SparkSession, path: str, start_ms: int, end_ms: int) -> None:
    """Writes the intervals of a span as one stretch of large files. Stop the stream meanwhile: a table takes one writer."""
    merge_segments(spark, path, INTERVAL_COLUMN, {ROWS: STORED_SCHEMA}, start_ms, end_ms, INTERVAL_MS)
