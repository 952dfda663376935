"""Keeps the auction fact as a published table and renews only what changed since the last run.

Every run sums up, per auction, hashes of all input rows that its fact rows
come from. These fingerprints are stored in the same commit as the fact. The
next run compares them and joins the inputs again for auctions whose
fingerprint differs; all other rows are carried over.

The table is divided into parts of neighbouring auction ids. Auctions are
numbered in the order in which they are listed, so what changed in a day lies
in few parts, and only those are written again.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.plans.auctions import (
    HOUSE_DEALER_ID,
    TITLE_ATTACHED_QUESTION,
    auction_fact,
    auction_monthly_budget,
    auction_relist,
    auction_work_calendar,
    problem_titles,
    resolutions_denorm,
    titles_denorm,
    unwind_statuses,
)
from gavel.sources.segments import Load, read_segments, segments, within

log = logging.getLogger("gavel")

PART = "_part"
FINGERPRINTS, CHANGES = "fingerprints", "changes"
IDS_PER_PART = 100_000


def row_hash(df: DataFrame) -> Column:
    """A hash of all columns that also tells which of them are null."""
    columns = [F.col(c) for c in df.columns]
    return F.xxhash64(*columns, F.array(*[c.isNull() for c in columns]))


def _sum_of_hashes(hashes: str) -> Column:
    """Adds hashes so that repeated rows count and their order does not."""
    return F.sum(F.col(hashes).cast("decimal(38,0)"))


def fingerprints(t: Mapping[str, DataFrame]) -> DataFrame:
    """auction_id and ``fingerprint`` of every auction: equal as long as none of its inputs changes.

    Input rows are hashed first, so one shuffle of narrow rows brings together what belongs to an auction.
    """
    auctions = t["auctions"].withColumn("auction_id", F.col("id"))
    answers = t["condition_report_answers"].where(F.col("question_id") == TITLE_ATTACHED_QUESTION)
    inputs = {
        "auction": auctions,
        "calendar": auction_work_calendar(auctions, t["working_day_counts"]),
        "budget": auction_monthly_budget(auctions, t["kpi_monthly_values"]),
        "relist": auction_relist(auctions),
        "unwind": unwind_statuses(t["auction_status"]),
        "title": t["title"],
        "problem": problem_titles(t["title"], t["title_note"]),
        "answer": answers,
        "arbitration": t["arbs"],
        "transport": t["transportation"],
    }
    hashed = [
        rows.select("auction_id", F.xxhash64(F.lit(name), row_hash(rows)).alias("hash"), F.lit(name == "auction").alias("known"))
        for name, rows in inputs.items()
    ]
    found = reduce(DataFrame.unionByName, hashed).groupBy("auction_id")
    return found.agg(_sum_of_hashes("hash").alias("fingerprint"), F.max("known").alias("known")).where("known").drop("known")


def fact_of(t: Mapping[str, DataFrame], ids: DataFrame) -> DataFrame:
    """The fact rows of the auctions in ``ids`` (auction_id), from no more input rows than they need."""

    def only(rows: DataFrame, key: str = "auction_id") -> DataFrame:
        return rows.join(ids.select(F.col("auction_id").alias(key)), key, "left_semi").select(rows.columns)

    auctions, title = only(t["auctions"], "id"), only(t["title"])
    # The house dealer's auctions of the same vehicles give the relist times.
    others = t["auctions"].where(F.col("dealer_id") == HOUSE_DEALER_ID)
    others = others.join(ids.select(F.col("auction_id").alias("id")), "id", "left_anti")
    others = others.join(auctions.select("vin"), "vin", "left_semi").select(auctions.columns)
    notes = t["title_note"].join(title.select(F.col("id").alias("title_id")), "title_id", "left_semi")
    return auction_fact(
        auctions,
        t["working_day_counts"],
        t["kpi_monthly_values"],
        titles_denorm(auctions, title, notes, only(t["condition_report_answers"])),
        resolutions_denorm(auctions.unionByName(others), only(t["auction_status"])),
        only(t["arbs"]),
        only(t["transportation"]),
    )


def _per_auction(rows: DataFrame, columns: list[str], state: str) -> DataFrame:
    """Number of an auction's rows and the sum of their hashes."""
    hashed = rows.select("auction_id", row_hash(rows.select(columns)).alias("hash"))
    return hashed.groupBy("auction_id").agg(F.count("*").alias(f"{state}_rows"), _sum_of_hashes("hash").alias(state))


def published_fact(spark: SparkSession, path: str) -> DataFrame | None:
    """The auction fact as of the last refresh, or None before the first."""
    return _read(spark, path).drop(PART) if segments(spark, path) else None


def _read(spark: SparkSession, path: str, spans: list[tuple[int, int]] | None = None, table: str = "rows") -> DataFrame:
    folder = segments(spark, path)[0].folder
    schema = spark.read.parquet(f"{path.rstrip('/')}/data/{folder}/{table}").schema
    return read_segments(spark, path, PART, schema, spans, table)


def refresh_fact(spark: SparkSession, t: Mapping[str, DataFrame], path: str, ids_per_part: int = IDS_PER_PART) -> DataFrame:
    """Brings the fact table at ``path`` up to date with the tables and returns the auctions whose rows changed.

    ``t`` holds the fact's input tables by name. Result: auction_id, ``change``
    (added, changed or removed) and ``fact_rows``, the number of rows now.
    Changed inputs that leave an auction's rows alike are not reported. The
    first run publishes and reports everything; a run without changes writes
    nothing. All of it becomes visible in one commit, so a run that stops
    leaves the last state, and the next one finds the same changes again.
    ``ids_per_part`` has to stay the same from run to run.
    """
    nothing = spark.createDataFrame([], "auction_id bigint, change string, fact_rows bigint")
    part = F.floor(F.col("auction_id") / ids_per_part).alias(PART)
    exists = bool(segments(spark, path))
    now = fingerprints(t).select("auction_id", "fingerprint", part).checkpoint()
    before = _read(spark, path, table=FINGERPRINTS) if exists else now.limit(0)
    old = before.select("auction_id", F.col("fingerprint").alias("old"))
    changed = now.join(old, "auction_id", "full").where("NOT fingerprint <=> old").select("auction_id", part).checkpoint()
    # At most one number per part of the table.
    spans = [(r[PART], r[PART] + 1) for r in changed.select(PART).distinct().collect()]
    if not spans:
        return nothing

    load = Load(spark, path, spans)
    fresh = fact_of(t, changed.select("auction_id"))
    columns = fresh.columns
    fresh = fresh.withColumn(PART, part)
    kept = None
    if exists:
        stored = _read(spark, path, spans)
        kept = stored.join(changed.select("auction_id"), "auction_id", "left_anti").select(fresh.columns)
    clustered = (fresh.unionByName(kept) if kept else fresh).hint("rebalance", F.col(PART)).sortWithinPartitions(PART)
    written = load.write(clustered)
    load.write(now.where(within(PART, spans)), FINGERPRINTS)

    both = _per_auction(written.join(changed.select("auction_id"), "auction_id", "left_semi"), columns, "new")
    if exists:
        earlier = _per_auction(stored.join(changed.select("auction_id"), "auction_id", "left_semi"), columns, "old")
    else:
        earlier = both.limit(0).select("auction_id", F.col("new_rows").alias("old_rows"), F.col("new").alias("old"))
    change = F.when(F.col("old_rows").isNull(), "added").when(F.col("new_rows").isNull(), "removed").otherwise("changed")
    report = both.join(earlier, "auction_id", "full").where("NOT (old <=> new AND old_rows <=> new_rows)")
    report = report.select(
        "auction_id", change.alias("change"), F.coalesce("new_rows", F.lit(0)).cast("bigint").alias("fact_rows"), part
    )
    found = load.write(report, CHANGES).drop(PART)
    load.commit()
    log.info("auction fact: %d parts renewed at %s", len(spans), path)
    return found
