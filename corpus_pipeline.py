"""Prepares a training corpus from the documents table, stage by stage.

Toxic documents go first, then recurring lines, near-duplicates and documents
that hold benchmark items; what is left is mixed to the sources' target
weights. Every stage's result is written out before the next one reads it, so a
failed run can be looked into and a lost executor costs one stage at most. Each
stage first frees what the ones before it left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm import fair_mix, latent_decontam, line_templates, simhash_index, toxicity_trees
from gavel.llm.common import release_finished, staged, word_count
from gavel.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that score as toxic."""
    release_finished(spark)
    return toxicity_trees.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes recurring lines out of the texts."""
    release_finished(spark)
    left = line_templates.drop_recurring_lines(docs)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    release_finished(spark)
    return simhash_index.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that hold a benchmark item."""
    release_finished(spark)
    return latent_decontam.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix in its order, each with the number of words to take from it."""
    release_finished(spark)
    return fair_mix.mix(docs.withColumn("size", word_count(F.col("text")))).where("taken > 0")


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed corpus made from all documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
