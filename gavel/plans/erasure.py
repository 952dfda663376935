"""Erases users from the stored event and profile tables and counts what was removed for each.

Only folders that hold rows of these users are written again, and each table
changes in one commit. The folders that were replaced still hold the erased rows, so they
are removed at once if this process wrote them; those of other processes are
named in the log for the tables' owner to remove.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from gavel.functions.times import INTERVAL_MS
from gavel.plans.exports import EVENTS, events_table, load_intervals
from gavel.plans.profiles import PART, PARTS, profile_rank
from gavel.sources.schemas import EVENT_SCHEMA, PEOPLE_SCHEMA
from gavel.sources.segments import read_segments, remove_unused, replace_spans, whole_folders

log = logging.getLogger("gavel")

REQUEST_LABEL = "beta"
VERSIONS_SCHEMA = StructType([*PEOPLE_SCHEMA.fields, StructField(PART, LongType())])


def erasure_requests(people: DataFrame, label: str = REQUEST_LABEL) -> DataFrame:
    """distinct_id of every user whose current profile bears the label; of tied records, one with it suffices."""
    newest = F.rank().over(Window.partitionBy("distinct_id").orderBy(*profile_rank()[:-1]))
    ranked = people.withColumn("_rank", newest).where("_rank = 1")
    return ranked.where(F.array_contains("labels", label)).select("distinct_id").distinct()


def _part(parts: int):
    return F.pmod(F.xxhash64("distinct_id"), F.lit(parts)).alias(PART)


def store_profile_versions(people: DataFrame, path: str, parts: int = PARTS) -> None:
    """Stores all profile records, every version of them, divided by user."""
    rows = people.select(*PEOPLE_SCHEMA.fieldNames(), _part(parts)).hint("rebalance", F.col(PART))
    replace_spans(rows.sortWithinPartitions(PART), path, [(0, parts)])


def profile_versions(spark: SparkSession, path: str, spans: list[tuple[int, int]] | None = None) -> DataFrame:
    return read_segments(spark, path, PART, VERSIONS_SCHEMA, spans)


def _counted(rows: DataFrame, users: DataFrame, position: str) -> DataFrame:
    return rows.join(users, "distinct_id", "left_semi").groupBy("distinct_id", position).count().checkpoint()


def _to_rewrite(spark: SparkSession, path: str, found: DataFrame, position: str) -> list[tuple[int, int]]:
    """What has to be written again so that no file keeps the rows found. They lie in so many intervals or parts at most."""
    positions = [(r[position], r[position] + 1) for r in found.select(position).distinct().collect()]
    return whole_folders(spark, path, positions)


def erase_users(spark: SparkSession, users: DataFrame, events_path: str, profiles_path: str) -> DataFrame:
    """Removes every row of the users (distinct_id) from both tables.

    Returns one row per user with ``events_removed`` and ``profiles_removed``.
    Users match exactly. Running it again removes nothing.
    """
    users = users.select("distinct_id").distinct().checkpoint()
    events = _counted(events_table(spark, events_path), users, "interval_start")
    if spans := _to_rewrite(spark, events_path, events, "interval_start"):
        left = events_table(spark, events_path, spans).join(users, "distinct_id", "left_anti")
        left = left.select(*EVENT_SCHEMA.fieldNames(), "interval_start").hint("rebalance", F.col("interval_start"))
        load_intervals(left.sortWithinPartitions("interval_start"), events_path, EVENTS, spans, INTERVAL_MS)
    profiles = _counted(profile_versions(spark, profiles_path), users, PART)
    if spans := _to_rewrite(spark, profiles_path, profiles, PART):
        left = profile_versions(spark, profiles_path, spans).join(users, "distinct_id", "left_anti").select(VERSIONS_SCHEMA.names)
        replace_spans(left.hint("rebalance", F.col(PART)).sortWithinPartitions(PART), profiles_path, spans)
    for path in (events_path, profiles_path):
        for folder in remove_unused(spark, path):
            log.warning("%s still holds erased rows; its owner has to remove it", folder)
    report = users
    for found, name in ((events, "events_removed"), (profiles, "profiles_removed")):
        report = report.join(found.groupBy("distinct_id").agg(F.sum("count").alias(name)), "distinct_id", "left")
    return report.fillna(0, ["events_removed", "profiles_removed"])
