"""Writers, staged JSON lines and path helpers for the jobs' tables.

Tables are Parquet directories addressed by path, so any shared file system
the cluster mounts (HDFS, object stores) works without a metastore.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger("gavel")
T = TypeVar("T")


def existing_schema(spark: SparkSession, path: str) -> StructType | None:
    """Schema of the table at ``path``, or None when there is no table yet."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path).schema
    except AnalysisException:
        return None


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def delete_own_path(spark: SparkSession, path: str) -> bool:
    """Deletes ``path`` recursively. Only for paths this process created."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.delete(p, True))


def delete_own_empty_folder(spark: SparkSession, path: str) -> bool:
    """Deletes the folder ``path`` only if it is empty. Only for folders this
    process created."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p) or fs.listStatus(p):
        return False
    return bool(fs.delete(p, False))


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of what the folder holds; none if it does not exist."""
    p, fs = _hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def align_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorders and casts ``df``'s columns to an existing table's schema.

    A table keeps its schema: missing columns fail the job rather than
    silently altering the table.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"rows lack columns of the existing table: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attaches a row-count observation that is filled when ``df`` is written."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def append_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    label: str = "load",
    schema: StructType | None = None,
) -> int:
    """Appends ``df`` to the Parquet table at ``path``, creating it if absent.

    Rows are cast and ordered to ``schema`` when given (the table's declared
    columns, so the table is not listed), else to the existing table's schema.
    Writes every row and raises if the write fails. Returns (and logs) the
    number of rows written, zero included.
    """
    spark = df.sparkSession
    if schema is None:
        schema = existing_schema(spark, path)
    if schema is not None:
        df = align_to(df, schema)
    df, obs = counted(df, label)
    df.write.mode("append").partitionBy(*partition_by).parquet(path)
    rows = int(obs.get["rows"])
    log.info("%s: %d rows appended to %s", label, rows, path)
    return rows


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    label: str = "load",
    schema: StructType | None = None,
) -> int:
    """Writes ``df`` into the table at ``path``, replacing only the partitions it
    holds rows for (dynamic partition overwrite); other partitions stay.

    Re-running a load for the same partitions therefore replaces its rows
    instead of appending duplicates. Returns the number of rows written.

    The existing table is never listed: a load touches only its own
    partitions, however many the table holds. With ``schema`` the rows are
    cast and ordered to the table's declared columns first. A path that does
    not exist yet has nothing to replace and is written directly, which skips
    the staging and per-partition moves of a dynamic overwrite.
    """
    spark = df.sparkSession
    if schema is not None:
        df = align_to(df, schema)
    df, obs = counted(df, label)
    writer = df.write.partitionBy(*partition_by)
    if path_exists(spark, path):
        # Dynamic overwrite stages the job's files and swaps whole partitions in
        # at job commit, so task-level file commits (algorithm 2) stay invisible
        # until then and save a second rename of every file.
        writer = (
            writer.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        )
    else:
        writer = writer.mode("errorifexists")
    writer.parquet(path)
    rows = int(obs.get["rows"])
    log.info("%s: %d rows written to %s", label, rows, path)
    return rows


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the table's complete versions, lowest first."""
    pattern, fs = _hadoop_path(spark, f"{path.rstrip('/')}/v-*/_SUCCESS")
    return sorted(int(found.getPath().getParent().getName()[2:]) for found in fs.globStatus(pattern) or [])


def read_published(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of a published table, or None if there is none."""
    versions = _versions(spark, path)
    return spark.read.parquet(f"{path.rstrip('/')}/v-{versions[-1]}") if versions else None


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete versions of a published table that are not the newest."""
    return [f"{path.rstrip('/')}/v-{number}" for number in _versions(spark, path)[:-1]]


def publish_table(df: DataFrame, path: str, label: str = "publish") -> tuple[int, str]:
    """Publishes ``df`` as the next version of the table at ``path``; returns its number of rows and its folder.

    A version counts only once Spark has marked its write as complete, so
    readers keep the previous one until then, and also after a failed write.
    Earlier versions stay until the owner of the folder removes them.
    """
    root, spark = path.rstrip("/"), df.sparkSession
    number = (_versions(spark, root) or [0])[-1] + 1
    while path_exists(spark, f"{root}/v-{number}"):  # left by a failed write
        number += 1
    df, obs = counted(df, label)
    df.write.mode("errorifexists").parquet(f"{root}/v-{number}")
    rows = int(obs.get["rows"])
    log.info("%s: %d rows published to %s", label, rows, root)
    return rows, f"{root}/v-{number}"


def stage_ndjson(df: DataFrame, key_path: str) -> int:
    """Writes ``df`` as JSON lines into the new folder ``key_path``, null
    fields written. An existing folder is an error, never overwritten."""
    df, obs = counted(df, "stage")
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(key_path)
    return int(obs.get["rows"])


def attempt_path(key_path: str) -> str:
    """A fresh folder below ``key_path`` for one staging attempt, so a retry or
    a rerun never writes over files it did not make."""
    return f"{key_path.rstrip('/')}/attempt-{uuid.uuid4().hex}"


def load_ndjson(spark: SparkSession, key_path: str, schema: StructType) -> DataFrame:
    """Reads JSON lines under a declared schema; a malformed or mistyped record
    fails the job instead of loading as nulls."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(key_path)


def with_retry(step: Callable[[], T], retries: int = 1, label: str = "step") -> T:
    """Runs ``step``, retrying it up to ``retries`` times on failure.

    Every step the jobs retry is idempotent (each staging attempt writes a
    fresh folder, loads replace their partitions), so a retry never doubles
    rows.
    """
    attempt = 0
    while True:
        try:
            return step()
        except Exception:
            if attempt >= retries:
                raise
            attempt += 1
            log.warning("%s failed; retry %d of %d", label, attempt, retries, exc_info=True)
