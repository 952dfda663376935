"""What users did: events without repeated deliveries, engagement per auction, and profiles as of each event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gavel.functions.times import grid_start
from gavel.operators.denorm import top_per_key
from gavel.sources.schemas import EVENT_SCHEMA, INTERVAL_COLUMN
from gavel.sources.tables import Tables

VIEW, BID = "auction_viewed", "bid_placed"
# Deliveries that agree in these are the same event. Without an insert_id nothing tells them apart.
SAME_EVENT = ["insert_id", "event", "distinct_id", "time"]
# Width of the time slices in which events are matched with profiles.
SLICE_MS = 3_600_000


def events_deduplicated(events: DataFrame) -> DataFrame:
    """Every event once, as first delivered, with its number of ``deliveries``.

    Deliveries share insert_id, event, user and time. An event without an
    insert_id cannot be told from a new one, so each such row is kept.
    """
    columns = EVENT_SCHEMA.fieldNames()
    known = events.where("insert_id IS NOT NULL").groupBy(*SAME_EVENT)
    first = known.agg(F.min(F.struct("processing_time", "properties")).alias("first"), F.count("*").alias("deliveries"))
    single = events.where("insert_id IS NULL").select(*columns, F.lit(1).cast("bigint").alias("deliveries"))
    return first.select("*", "first.*").select(*columns, "deliveries").unionByName(single)


def auction_engagement(auctions: DataFrame, events: DataFrame) -> DataFrame:
    """Every auction with its viewers, bidders, bids and highest bid, beside how it ended.

    Events are summed up per auction and user first, so a much-watched auction
    is no heavier than others.
    """
    wanted = events_deduplicated(events.where(F.col("event").isin(VIEW, BID)))
    said = F.from_json("properties", "auction_id bigint, amount double")
    wanted = wanted.select("event", "distinct_id", said.alias("said")).select("event", "distinct_id", "said.*")
    by_user = wanted.where("auction_id IS NOT NULL").groupBy("auction_id", "event", "distinct_id")
    by_user = by_user.agg(F.count("*").alias("n"), F.max("amount").alias("amount"))
    bid = F.col("event") == BID
    found = by_user.groupBy("auction_id").agg(
        F.count(F.when(~bid, 1)).alias("viewers"),
        F.count(F.when(bid, 1)).alias("bidders"),
        F.sum(F.when(bid, F.col("n"))).alias("bids"),
        F.max(F.when(bid, F.col("amount"))).alias("highest_bid"),
    )
    every = auctions.select(F.col("id").alias("auction_id"), "status", "sold").join(found, "auction_id", "left")
    return every.fillna(0, ["viewers", "bidders", "bids"])


def events_with_profile(events: DataFrame, people: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """Every event beside its user's latest profile at that time.

    A user's time is cut into slices. The profile that holds when a slice begins
    comes from one row per earlier slice, so that the events of a very busy user
    are matched slice by slice in many tasks.
    """
    newest = [F.col(c).desc_nulls_last() for c in ("last_seen", "properties", "labels")]
    profiles = top_per_key(people.where("time IS NOT NULL"), ["distinct_id", "time"], newest)
    profile = F.struct(*[F.col(c).alias(f"profile_{c}") for c in ("time", "properties", "labels")])
    columns = EVENT_SCHEMA.fieldNames()
    stream = events.select(*columns, F.lit(True).alias("_is_event")).unionByName(
        profiles.select("distinct_id", "time", profile.alias("_profile"), F.lit(False).alias("_is_event")),
        allowMissingColumns=True,
    )
    stream = stream.withColumn("_slice", F.floor(F.col("time") / slice_ms))

    latest = profiles.select("distinct_id", F.floor(F.col("time") / slice_ms).alias("_slice"), "time", profile.alias("_profile"))
    latest = latest.groupBy("distinct_id", "_slice").agg(F.max_by("_profile", "time").alias("_profile"))
    slices = events.select("distinct_id", F.floor(F.col("time") / slice_ms).alias("_slice")).distinct()
    before = Window.partitionBy("distinct_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.join(latest, ["distinct_id", "_slice"], "full").select(
        "distinct_id", "_slice", F.last("_profile", ignorenulls=True).over(before).alias("_carried")
    )

    # A profile of the same time as an event counts for it, so profiles come first.
    so_far = Window.partitionBy("distinct_id", "_slice").orderBy("time", "_is_event")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = stream.withColumn("_profile", F.last("_profile", ignorenulls=True).over(so_far)).where("_is_event")
    matched = matched.join(carried, ["distinct_id", "_slice"], "left")
    return matched.withColumn("_profile", F.coalesce("_profile", "_carried")).select(*columns, "_profile.*")


def _number(token: Column) -> Column:
    """A JSON number in one form, however it was written; beyond 15 digits, where a double would round it, as it is."""
    exact = F.length(F.regexp_replace(token, "[^0-9]", "")) <= 15
    return F.when(exact, F.coalesce(token.try_cast("double").cast("string"), token)).otherwise(token)


def _same_json(a: Column, b: Column) -> Column:
    """Whether two JSON texts with keys in the same order and no spacing hold the same values."""

    def in_one_form(text: Column) -> Column:
        tokens = F.regexp_extract_all(text, F.lit(r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+'), F.lit(0))
        return F.array_join(F.transform(tokens, lambda t: F.when(t.rlike("^-?[0-9]"), _number(t)).otherwise(t)), "")

    return a.eqNullSafe(b) | F.coalesce(in_one_form(a) == in_one_form(b), F.lit(False))


def profile_changes(people: DataFrame) -> DataFrame:
    """Per user and export interval, the profile properties that differ from the user's previous version.

    Values are compared as parsed JSON: key order, spacing and how a number is
    written make no change, the order of a list does. Records without a time or whose properties are
    not a JSON object are left out.
    """
    properties = F.try_variant_get(F.try_parse_json("properties"), "$", "map<string,variant>")
    # Written back, a parsed object has its keys in order and no spacing.
    values = F.transform_values(properties, lambda _, value: F.to_json(value))
    rows = people.where("time IS NOT NULL").withColumns({INTERVAL_COLUMN: grid_start("time"), "_new": values})
    newest = [F.col(c).desc_nulls_last() for c in ("time", "last_seen", "properties")]
    versions = top_per_key(rows.where("_new IS NOT NULL"), ["distinct_id", INTERVAL_COLUMN], newest)
    by_time = Window.partitionBy("distinct_id").orderBy(INTERVAL_COLUMN)
    versions = versions.withColumn("_old", F.lag("_new").over(by_time)).where("_old IS NOT NULL")
    keys = F.explode(F.array_union(F.map_keys("_new"), F.map_keys("_old"))).alias("property")
    found = versions.select("*", keys).select(
        "distinct_id", INTERVAL_COLUMN, "property",
        F.col("_old")[F.col("property")].alias("old_value"), F.col("_new")[F.col("property")].alias("new_value"),
    )
    change = F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "removed").otherwise("changed")
    return found.where(~_same_json(F.col("old_value"), F.col("new_value"))).select(
        "distinct_id", INTERVAL_COLUMN, "property", change.alias("change"), "old_value", "new_value"
    )


# --------------------------------------------------------------------------
# Jobs over a directory of tables: (spark, base_dir) -> DataFrame
# --------------------------------------------------------------------------


def events_deduplicated_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return events_deduplicated(Tables(spark, base_dir)["raw_events"])


def auction_engagement_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return auction_engagement(t["auctions"], t["raw_events"])


def events_with_profile_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return events_with_profile(t["raw_events"], t["people"])


def profile_changes_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_changes(Tables(spark, base_dir)["people"])
