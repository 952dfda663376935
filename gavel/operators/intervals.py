"""Fixed-width epoch-millisecond intervals: assignment, grids and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.times import GRID_ORIGIN_MS, INTERVAL_MS, grid_start


def interval_grid(spark: SparkSession, start_ms: int, end_ms: int, width_ms: int = INTERVAL_MS) -> DataFrame:
    """One row per interval start in ``[start_ms, end_ms)``, as ``interval_start``."""
    return spark.range(start_ms, end_ms, width_ms).select(F.col("id").alias("interval_start"))


def in_span(df: DataFrame, ms_col: str, start_ms: int, end_ms: int) -> DataFrame:
    """Rows with ``start_ms <= ms_col < end_ms``; a filter on the raw column, so
    it reaches the Parquet scan. Null never qualifies."""
    c = F.col(ms_col)
    return df.filter((c >= F.lit(start_ms)) & (c < F.lit(end_ms)))


def with_interval(
    df: DataFrame, ms_col: str, width_ms: int = INTERVAL_MS, origin_ms: int = GRID_ORIGIN_MS, name: str = "interval_start"
) -> DataFrame:
    """Adds the start of the grid interval holding ``ms_col``."""
    return df.withColumn(name, grid_start(F.col(ms_col), width_ms, origin_ms))


def rows_per_interval(
    df: DataFrame, ms_col: str, start_ms: int, end_ms: int, width_ms: int = INTERVAL_MS
) -> DataFrame:
    """``(interval_start, rows)`` for every interval of the span, zero included.

    Rows are counted with a partial aggregate (at most one row per interval
    leaves each map task), then laid on the grid.
    """
    spark = df.sparkSession
    counts = (
        with_interval(in_span(df, ms_col, start_ms, end_ms), ms_col, width_ms, start_ms)
        .groupBy("interval_start")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    grid = interval_grid(spark, start_ms, end_ms, width_ms)
    return grid.join(counts, "interval_start", "left").select(
        "interval_start", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def empty_intervals(df: DataFrame, ms_col: str, start_ms: int, end_ms: int, width_ms: int = INTERVAL_MS) -> DataFrame:
    """Intervals of the span holding no row: ``(interval_start, interval_end)``."""
    spark = df.sparkSession
    present = with_interval(in_span(df, ms_col, start_ms, end_ms), ms_col, width_ms, start_ms).select(
        "interval_start"
    ).distinct()
    grid = interval_grid(spark, start_ms, end_ms, width_ms)
    return grid.join(present, "interval_start", "left_anti").select(
        "interval_start", (F.col("interval_start") + F.lit(width_ms)).alias("interval_end")
    )
