"""Data alerts over timestamped rows.

The burst alert counts, for every row, the rows in the trailing window
``[t - width, t]``. A single global window would put every row into one
task, so rows are first reduced to one count per distinct timestamp (a
partial aggregate), then bucketed by ``width``: a row's trailing window only
reaches its own bucket and the previous one, so each bucket is evaluated
together with a copy of the previous bucket. A bucket holds at most one row
per distinct millisecond, which bounds every window task whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def counts_per_ms(rows: DataFrame, ms_col: str) -> DataFrame:
    """``(ms_col, rows)``: how many rows bear each timestamp."""
    return rows.groupBy(ms_col).agg(F.count(F.lit(1)).alias("rows"))


def trailing_counts(
    rows: DataFrame, ms_col: str, width_ms: int, name: str = "n_trailing", per_ms: DataFrame | None = None
) -> DataFrame:
    """``(ms_col, name)``: per distinct timestamp, the number of ``rows`` with a
    timestamp in ``[t - width_ms, t]`` (repeated rows counted).

    Where the rows were counted before, or more rows are to be counted,
    ``per_ms`` gives the counts (see ``counts_per_ms``).
    """
    per_ms = (counts_per_ms(rows, ms_col) if per_ms is None else per_ms).withColumnRenamed("rows", "_n")
    bucket = F.floor(F.col(ms_col) / F.lit(width_ms))
    own = per_ms.select(ms_col, "_n", bucket.alias("_b"), F.lit(True).alias("_own"))
    carried = per_ms.select(ms_col, "_n", (bucket + 1).alias("_b"), F.lit(False).alias("_own"))
    window = Window.partitionBy("_b").orderBy(ms_col).rangeBetween(-width_ms, 0)
    return (
        own.unionByName(carried)
        .withColumn(name, F.sum("_n").over(window))
        .filter(F.col("_own"))
        .select(ms_col, F.col(name).cast("bigint").alias(name))
    )


def bursts(
    rows: DataFrame, ms_col: str, width_ms: int, threshold: int, name: str, per_ms: DataFrame | None = None
) -> DataFrame:
    """Every row of ``rows`` with at least ``threshold`` rows (itself included)
    in its trailing window, with that count as ``name``.

    ``per_ms`` holds the counts per timestamp if there are more rows to count
    than those to report, such as rows of earlier batches.
    """
    counts = trailing_counts(rows, ms_col, width_ms, name, per_ms)
    return rows.join(counts, ms_col, "inner").filter(F.col(name) >= F.lit(threshold))
