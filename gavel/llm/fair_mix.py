"""Mixes sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a shuffled order, read again from
the start when it runs out. A document's virtual finish time is the number of
its source's words up to its end, divided by the source's target. At time t
each source has given t times its target, so the whole budget is spent at time
1: the mix is everything that finishes by then, in order of finish, with the
document under way at that moment cut where the budget ends.

Everything runs on DataFrame functions. Running totals are taken within slices
of a source's shuffled order and shifted by the totals of earlier slices, so a
source with most of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from gavel.llm.common import word_count
from gavel.sources.tables import read_table

# A source's shuffled order is cut into 2 ** SLICE_BITS slices.
SLICE_BITS = 16
CYCLE = (5.0, 2.0, 1.0)


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...] = CYCLE) -> DataFrame:
    """Gives the sources, by code point with null last, the weights of the cycle in turn.

    The ranking takes one row per source through one task.
    """
    rank = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, cycle))
    return sources.select("source", F.get(weights, rank % len(cycle)).alias("weight"))


def source_targets(totals: DataFrame, budget_share: float, max_repeats: int) -> DataFrame:
    """Shares the budget among the sources by weight.

    ``totals`` holds source, source_size and weight. No source gets more than
    ``max_repeats`` times its size; what it leaves is shared again by weight.
    With the sources in the order in which they reach that limit, the final
    share per unit of weight is the largest of the shares found when each
    source in turn is the first that is still below its limit.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    everything = W.partitionBy()
    order = W.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(limit).over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * F.lit(budget_share)
    level = F.max("level").over(everything)
    return totals.withColumn("level", (budget - full) / open_weight).select(
        "source", "source_size", F.least(limit, F.col("weight") * level).alias("target")
    )


def _taken(before: Column, size: Column, source_size: Column, target: Column, max_repeats: int) -> Column:
    rounds = [F.greatest(F.lit(0.0), F.least(size, target - before - source_size * k)) for k in range(max_repeats)]
    return F.round(sum(rounds[1:], rounds[0])).cast("long")


def mix(
    documents: DataFrame,
    cycle: tuple[float, ...] = CYCLE,
    budget_share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 17,
) -> DataFrame:
    """Adds to each document how many of its words the mix takes, in the order of the mix.

    ``documents`` needs doc_id, source and size (words); other columns are kept
    unless they bear the name of a new one. New columns: source_size, target,
    taken and virtual_finish, the time at which the document is first through.
    Documents that the mix does not reach stay, with taken 0. A null source is
    a source of its own; an empty document takes 0; repeated rows are separate
    documents. Without any words all targets are 0. Reruns agree, since the
    shuffled order comes from a hash of the id.
    """
    new = ["source_size", "target", "taken", "virtual_finish"]
    inner = ["_order", "_slice", "_before", "_source"]
    place = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size"))
    rows = documents.drop(*new, *inner).withColumn("_order", place)
    rows = rows.withColumn("_slice", F.shiftrightunsigned("_order", 64 - SLICE_BITS))

    slices = rows.groupBy("source", "_slice").agg(F.sum("size").alias("slice_size"))
    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    weights = cyclic_weights(sources, cycle).withColumnRenamed("source", "_source")
    weighted = sources.join(weights, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    targets = source_targets(weighted, budget_share, max_repeats).withColumnRenamed("source", "_source")

    earlier = W.partitionBy("source").orderBy("_slice").rowsBetween(W.unboundedPreceding, -1)
    starts = slices.select(
        F.col("source").alias("_source"),
        F.col("_slice").alias("_start_slice"),
        F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("_start"),
    )
    within = W.partitionBy("source", "_slice").orderBy("_order", "doc_id").rowsBetween(W.unboundedPreceding, 0)
    queued = (
        rows.withColumn("_before", F.sum("size").over(within) - F.col("size"))
        .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_start_slice")))
        .withColumn("_before", F.col("_before") + F.col("_start"))
        .drop("_source", "_start_slice", "_start")
        .join(targets, F.col("source").eqNullSafe(F.col("_source")))
    )
    taken = _taken(F.col("_before"), F.col("size"), F.col("source_size"), F.col("target"), max_repeats)
    finish = F.try_divide(F.col("_before") + F.col("size"), F.col("target"))
    return (
        queued.withColumn("taken", taken)
        .withColumn("virtual_finish", finish)
        .drop(*inner)
        .orderBy(F.col("virtual_finish").asc_nulls_last(), "doc_id")
    )


def mix_documents_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with the words that a mix of 150% of the corpus takes from each."""
    documents = read_table(spark, sf_dir, "documents")
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(sized).select("doc_id", "size", "source_size", "target", "taken", "source", "virtual_finish")
