"""Structured Streaming ingestion of landed feed files.

Landed files are read under the declared schema and appended to a table
partitioned by export interval. The file sink's metadata log together with
the checkpoint makes the load exactly-once: each landed file is taken once,
a restart resumes where the last committed batch ended, and files that land
while the job is stopped are taken on restart. Events are assigned to
intervals by processing time and no watermark is set on this path, so no
event is ever dropped as late, however old its event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gavel.operators.intervals import with_interval
from gavel.plans.exports import profile_reshape
from gavel.sources.schemas import EVENT_SCHEMA, PEOPLE_SCHEMA

EXPORT_TRIGGER = "120 seconds"


def read_landed(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    fmt: str = "parquet",
    archive_dir: str | None = None,
    path_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the files landing in ``landing_dir``, under ``schema``.

    With ``archive_dir``, a file is moved there once a batch holding it has
    committed, so the landing folder holds only files not yet taken; without
    it, landed files stay where they are (the checkpoint alone keeps each
    file from being taken twice). Landed files are never deleted. JSON lines
    are read in FAILFAST mode, so a malformed record stops the stream instead
    of loading as nulls.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir)


def events_for_table(events: DataFrame) -> DataFrame:
    """The six event columns plus the processing-time interval start."""
    return with_interval(events.select(*EVENT_SCHEMA.fieldNames()), "processing_time")


def people_for_table(people: DataFrame) -> DataFrame:
    """Exported profile records (non-null time) plus the interval of the raw time."""
    timed = with_interval(people.select(*PEOPLE_SCHEMA.fieldNames()).filter(F.col("time").isNotNull()), "time")
    return profile_reshape(timed, "interval_start")


def start_table_stream(
    rows: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    trigger_interval: str = EXPORT_TRIGGER,
    name: str | None = None,
) -> StreamingQuery:
    """Appends a stream to the Parquet table at ``table_path``, partitioned by
    ``interval_start``; either once for all available input or every
    ``trigger_interval``."""
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("interval_start")
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def ingest_events(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    archive_dir: str | None = None,
    available_now: bool = True,
    fmt: str = "parquet",
) -> StreamingQuery:
    stream = read_landed(spark, landing_dir, EVENT_SCHEMA, fmt, archive_dir)
    return start_table_stream(events_for_table(stream), table_path, checkpoint_dir, available_now)


def ingest_people(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    archive_dir: str | None = None,
    available_now: bool = True,
    fmt: str = "parquet",
) -> StreamingQuery:
    stream = read_landed(spark, landing_dir, PEOPLE_SCHEMA, fmt, archive_dir)
    return start_table_stream(people_for_table(stream), table_path, checkpoint_dir, available_now)


def run_to_completion(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Waits for an ``availableNow`` query to take all input and stop; raises
    the query's error if it failed."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
