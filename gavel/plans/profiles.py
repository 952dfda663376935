"""Current user profiles from the appended profile exports.

The export keeps every profile version. The current profile of a user is the
record ranking highest by (time, last_seen, properties, labels), nulls lowest,
strings in binary order. Picking it is a top-1-per-key window that Spark
limits per map task before the shuffle, so a user with millions of versions
ships one row per task.

Merging interval batches into a keyed table keeps, per user, the higher
ranked of the stored and the incoming record. That merge is associative and
commutative, so merging intervals one at a time, in any grouping, or merging
the same interval twice all leave the same table; a backfill merges many
intervals in one job. The table is divided into parts by a hash of the user,
and a merge reads and writes only the parts of its own users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gavel.operators.denorm import top_per_key
from gavel.operators.intervals import in_span
from gavel.plans.exports import DEFAULT_SPAN
from gavel.session import run_dir
from gavel.sources.schemas import PEOPLE_SCHEMA
from gavel.sources.segments import read_segments, replace_spans
from gavel.sources.tables import Tables

PROFILE_COLUMNS = PEOPLE_SCHEMA.fieldNames()
# Columns ranking profile versions, highest first; nulls rank lowest.
PROFILE_RANK_COLUMNS = ["time", "last_seen", "properties", "labels"]
# Intervals that one merge takes: two days.
BATCH_MS = 2 * 86_400_000
PART = "_part"
PARTS = 1024


def profile_rank():
    return [F.col(c).desc_nulls_last() for c in PROFILE_RANK_COLUMNS]


def current_profiles(people: DataFrame) -> DataFrame:
    """One row per ``distinct_id``: its highest-ranked record, unchanged."""
    return top_per_key(people.select(*PROFILE_COLUMNS), "distinct_id", profile_rank())


def profiles_table(spark: SparkSession, table_root: str, spans: list[tuple[int, int]] | None = None) -> DataFrame:
    """The current profile of every user merged so far; with ``spans``, only of users in these parts."""
    schema = StructType([*PEOPLE_SCHEMA.fields, StructField(PART, LongType())])
    return read_segments(spark, table_root, PART, schema, spans).drop(PART)


def merge_profiles(spark: SparkSession, table_root: str, incoming: DataFrame, parts: int = PARTS) -> DataFrame:
    """Merges ``incoming`` profile records into the keyed table at ``table_root`` and returns the table.

    New users are inserted, users with a higher-ranked incoming record are
    updated, others keep their row. Each merge is one commit, so readers never
    see a half-written table and a failed merge leaves the previous one
    current. ``parts`` has to stay the same from merge to merge.
    """
    part = F.pmod(F.xxhash64("distinct_id"), F.lit(parts)).alias(PART)
    rows = incoming.select(*PROFILE_COLUMNS)
    spans = [(r[PART], r[PART] + 1) for r in rows.select(part).distinct().collect()]
    if spans:
        merged = current_profiles(profiles_table(spark, table_root, spans).unionByName(rows))
        clustered = merged.select("*", part).hint("rebalance", F.col(PART)).sortWithinPartitions(PART)
        replace_spans(clustered, table_root, spans)
    return profiles_table(spark, table_root)


def upsert_span(
    spark: SparkSession, people: DataFrame, table_root: str, start_ms: int, end_ms: int, batch_ms: int = BATCH_MS
) -> DataFrame:
    """Merges every interval of ``[start_ms, end_ms)`` (by ``time``) into the table, in batches of intervals in time order."""
    table = profiles_table(spark, table_root)
    for start in range(start_ms, end_ms, batch_ms):
        table = merge_profiles(spark, table_root, in_span(people, "time", start, min(start + batch_ms, end_ms)))
    return table


# --------------------------------------------------------------------------
# Jobs over a directory of tables: (spark, base_dir) -> DataFrame
# --------------------------------------------------------------------------


def people_current_profiles_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_profiles(Tables(spark, base_dir)["people"])


def people_profile_upsert_query(spark: SparkSession, base_dir: str) -> DataFrame:
    root = run_dir(spark, "people_profile_upsert")
    return upsert_span(spark, Tables(spark, base_dir)["people"], f"{root}/profiles", *DEFAULT_SPAN)
