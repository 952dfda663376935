"""Denormalization operators over history tables.

History tables hold many rows per entity. These operators pick one row per
entity, aggregate milestones, attach attributes and derive "ever happened"
flags, always by a key, so every step is a hash-partitioned aggregate or a
window that Spark limits per partition before shuffling (a hot key never
reaches the shuffle with more than one candidate row per map task).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def top_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Keeps, per key, the single row that sorts first by ``order``.

    ``order`` should end in a unique column for a deterministic pick. The
    plan is ``WindowGroupLimit`` (partial, before the exchange) + exchange +
    ``WindowGroupLimit`` (final): each map task forwards at most one row per
    key, so a key holding a third of the table costs no more shuffle than
    any other.
    """
    rank = F.row_number().over(Window.partitionBy(*_cols(keys)).orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def first_per_key(df: DataFrame, keys: str | Sequence[str], by: str = "id") -> DataFrame:
    """The row with the lowest ``by`` per key (by id, not by time)."""
    return top_per_key(df, keys, [F.col(by).asc()])


def last_per_key(df: DataFrame, keys: str | Sequence[str], by: str = "id") -> DataFrame:
    """The row with the highest ``by`` per key, its null fields kept."""
    return top_per_key(df, keys, [F.col(by).desc()])


def extreme_id(df: DataFrame, key: str, by: str = "id", lowest: bool = True, name: str | None = None) -> DataFrame:
    """Lowest (or highest) ``by`` per ``key``; a partial hash aggregate."""
    agg = F.min if lowest else F.max
    return df.groupBy(key).agg(agg(by).alias(name or ("min_id" if lowest else "max_id")))


def milestones(df: DataFrame, key: str, readings: dict[str, Column]) -> DataFrame:
    """Independent maxima per key of already-converted readings; nulls skipped.

    Convert before aggregating: in the repeated autumn hour an earlier
    instant can have the later wall-clock reading.
    """
    return df.groupBy(key).agg(*[F.max(c).alias(name) for name, c in readings.items()])


def earliest(df: DataFrame, key: str | Sequence[str], reading: Column, name: str) -> DataFrame:
    """Earliest reading per key (a null key forms its own group)."""
    return df.groupBy(*_cols(key)).agg(F.min(reading).alias(name))


def matching_keys(df: DataFrame, key: str, predicate: Column) -> DataFrame:
    """Distinct keys of the rows meeting ``predicate``; null predicates never match."""
    return df.filter(predicate).select(key).distinct()


def flag_from_keys(df: DataFrame, df_key: str, hits: DataFrame, hit_key: str, name: str) -> DataFrame:
    """Adds boolean ``name``: whether ``df_key`` is among the (distinct) ``hits`` keys.

    ``hits`` must be distinct on ``hit_key``, so the left join never adds rows.
    """
    marked = hits.select(F.col(hit_key).alias("_hit_key"), F.lit(True).alias("_hit"))
    return (
        df.join(marked, df[df_key] == marked["_hit_key"], "left")
        .withColumn(name, F.coalesce(F.col("_hit"), F.lit(False)))
        .drop("_hit_key", "_hit")
    )


def bool_to_flag(c: Column) -> Column:
    """TRUE -> 1; FALSE or null -> 0, as BIGINT."""
    return F.when(F.coalesce(c, F.lit(False)), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def live_rows(df: DataFrame, flags: Iterable[str]) -> DataFrame:
    """Rows whose flags are all exactly FALSE; a null flag excludes the row."""
    cond = F.lit(True)
    for f in flags:
        cond = cond & (F.col(f) == F.lit(False))
    return df.filter(cond)


def enrich(base: DataFrame, key: str, *sides: DataFrame) -> DataFrame:
    """Left-joins each side on ``key``; duplicate keys on a side repeat base rows."""
    out = base
    for side in sides:
        out = out.join(side, key, "left")
    return out


def with_all_matches(base: DataFrame, key: str, side: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """``base LEFT JOIN side USING (key)`` for a side with many rows per key.

    The side first gets one row of nulls for each key it lacks; then a single
    inner join does, and ``base`` is computed once. Adaptive execution splits a
    skewed key on either side of an inner join, but only on the preserved side
    of an outer join, so a key holding a third of the side's rows is spread
    over several tasks.

    ``keys`` names the keys of ``base`` where they can be read more cheaply
    than from ``base`` itself; more keys than it has do no harm. A null key
    matches nothing and keeps its row.
    """
    lacking = (base if keys is None else keys).select(key).distinct().join(side.select(key), key, "left_anti")
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in side.schema.fields if f.name != key]
    matches = side.where(F.col(key).isNotNull()).unionByName(lacking.select(key, *nulls)).withColumnRenamed(key, "_key")
    columns = [key, *(c for c in base.columns if c != key), *(c for c in side.columns if c != key)]
    return base.join(matches, F.col(key).eqNullSafe(F.col("_key"))).select(*columns)
