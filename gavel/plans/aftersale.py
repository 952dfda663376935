"""After the sale: work that is still open, how sales shrink by unwinding, and what becomes of unwound vehicles."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gavel.functions.times import local_date, local_reading
from gavel.operators.denorm import first_per_key, live_rows
from gavel.plans.auctions import HOUSE_DEALER_ID, first_unwind_per_auction, unwind_statuses
from gavel.sources.tables import Tables

MICROSECONDS_PER_HOUR = 3_600_000_000


def open_per_day(days: DataFrame, items: Mapping[str, DataFrame]) -> DataFrame:
    """Each row of ``days`` with the number of items open at the end of its ``date``, one column per kind of item.

    Items have a ``start`` and an ``end``, both wall-clock readings. Without a
    start an item is never open, without an end it stays open. Only the numbers
    opened and closed per day are added up over time, so a backlog of years
    costs no more than its days.
    """
    changes = []
    for name, rows in items.items():
        # An item that ends before it starts is never open.
        steps = F.array(
            F.struct(F.to_date("start").alias("date"), F.lit(1).alias(name)),
            F.struct(F.to_date(F.when(F.col("end").isNotNull(), F.greatest("start", "end"))).alias("date"), F.lit(-1).alias(name)),
        )
        step = rows.where("start IS NOT NULL").select(F.explode(steps).alias("step")).select("step.*")
        changes.append(step.where("date IS NOT NULL").groupBy("date").agg(F.sum(name).alias(name)))
    everything = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), changes, days.withColumn("_day", F.lit(True)))
    until = Window.partitionBy(F.lit(0)).orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {name: F.coalesce(F.sum(name).over(until), F.lit(0)).cast("bigint") for name in items}
    return everything.withColumns(totals).where("_day").select(*days.columns, *items)


def open_work_daily(working_day_counts: DataFrame, arbs: DataFrame, transportation: DataFrame, title: DataFrame) -> DataFrame:
    """Arbitrations open, transports under way and titles in the post at the end of each day of the calendar.

    Repeated rows count once.
    """

    def spans(rows: DataFrame, start: str | Column, end: str | Column) -> DataFrame:
        start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
        return rows.distinct().select(start.alias("start"), end.alias("end"))

    found = open_per_day(
        working_day_counts.select("date", "work_day_value"),
        {
            "open_arbitrations": spans(arbs, "arb_open_dt_est", "arb_close_dt_est"),
            "open_transports": spans(transportation, "created_dt_est", "delivered_dt_est"),
            "titles_in_post": spans(live_rows(title, ["deleted"]), local_reading("title_sent_date"), local_reading("title_received_date")),
        },
    )
    return found.withColumnRenamed("date", "work_date")


def unwind_triangle(auctions: DataFrame, auction_status: DataFrame) -> DataFrame:
    """Per month of sale, how many of its sold auctions were unwound in each month since, and up to it.

    Every month of sale runs to the last month in which any sold auction was
    unwound. Unwinds dated before the sale count in the month of the sale.
    """

    def months(date: Column | str) -> Column:
        return F.year(date) * 12 + F.month(date)

    sold = auctions.where("sold = 1 AND end_time IS NOT NULL")
    sold = sold.select(F.col("id").alias("auction_id"), F.trunc(local_date("end_time"), "month").alias("sale_month"))
    unwound = first_unwind_per_auction(auction_status).select("auction_id", months("unwound_dt_est").alias("unwound_month"))
    # From here on there is one row per pair of months.
    pairs = sold.join(unwound, "auction_id", "left").groupBy("sale_month", "unwound_month").agg(F.count("*").alias("n"))
    pairs = pairs.withColumn("month_no", F.greatest(F.col("unwound_month") - months("sale_month"), F.lit(0)))
    pairs = pairs.withColumn("month_no", F.when(F.col("unwound_month").isNotNull(), F.col("month_no")))
    latest = F.max("unwound_month").over(Window.partitionBy(F.lit(0)))
    sales = pairs.withColumn("latest", latest).groupBy("sale_month").agg(F.sum("n").alias("sold_auctions"), F.max("latest").alias("latest"))
    last = F.greatest(F.col("latest") - months("sale_month"), F.lit(0))
    cells = sales.select("sale_month", "sold_auctions", F.explode(F.sequence(F.lit(0), last)).alias("month_no"))
    counts = pairs.groupBy("sale_month", "month_no").agg(F.sum("n").alias("unwound_auctions"))
    cells = cells.join(counts, ["sale_month", "month_no"], "left").fillna(0, ["unwound_auctions"])
    to_date = F.sum("unwound_auctions").over(Window.partitionBy("sale_month").orderBy("month_no"))
    return cells.withColumn("unwound_to_date", to_date).select(
        "sale_month", F.col("month_no").cast("bigint").alias("month_no"), "sold_auctions", "unwound_auctions", "unwound_to_date",
        (F.col("unwound_to_date") / F.col("sold_auctions")).alias("unwound_share"),
    )


def unwind_recovery(auctions: DataFrame, auction_status: DataFrame, dealer_id: int = HOUSE_DEALER_ID) -> DataFrame:
    """Per unwound auction, the dealer's next auction of the same vehicle that ended after the unwind, and the wait for it.

    Unwinds and later auctions of a vehicle are put in one order of time and
    passed through once, so a vehicle that is auctioned again and again gives
    no pairs.
    """
    first = first_per_key(unwind_statuses(auction_status), "auction_id", by="id").select("auction_id", F.col("time").alias("at"))
    unwound = auctions.select(F.col("id").alias("auction_id"), "vin").join(first, "auction_id")
    relist = ["relist_auction_id", "relist_end_time", "relist_status", "relist_sold"]
    house = auctions.where((F.col("dealer_id") == dealer_id) & F.col("vin").isNotNull() & F.col("end_time").isNotNull())
    house = house.select("vin", F.struct(*[F.col(c).alias(n) for c, n in zip(("id", "end_time", "status", "sold"), relist, strict=True)]).alias("next"))
    # An auction is not its own relist; then the one after it counts.
    in_time = Window.partitionBy("vin").orderBy("next.relist_end_time", "next.relist_auction_id")
    house = house.withColumn("after", F.lead("next").over(in_time)).withColumn("at", F.col("next.relist_end_time"))
    searched = unwound.where("vin IS NOT NULL AND at IS NOT NULL")
    # Latest first; at the same instant unwinds come first, since a relist has to end after them.
    backwards = Window.partitionBy("vin").orderBy(
        F.desc("at"), F.col("auction_id").isNull(), F.desc("next.relist_auction_id")
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = searched.unionByName(house, allowMissingColumns=True)
    seen = F.last(F.when(F.col("next").isNotNull(), F.struct("next", "after")), ignorenulls=True).over(backwards)
    both = both.withColumn("seen", seen).where("auction_id IS NOT NULL")
    itself = F.col("seen.next.relist_auction_id") == F.col("auction_id")
    found = both.select("auction_id", "at", F.when(itself, F.col("seen.after")).otherwise(F.col("seen.next")).alias("next"))
    rest = unwound.where("vin IS NULL OR at IS NULL").select("auction_id", "at")
    found = found.unionByName(rest, allowMissingColumns=True)
    wait = (F.unix_micros("next.relist_end_time") - F.unix_micros("at")) / MICROSECONDS_PER_HOUR
    return found.select("auction_id", F.col("at").alias("unwound_at"), *[F.col(f"next.{n}").alias(n) for n in relist], wait.alias("wait_hours"))


# --------------------------------------------------------------------------
# Jobs over a directory of tables: (spark, base_dir) -> DataFrame
# --------------------------------------------------------------------------


def open_work_daily_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return open_work_daily(t["working_day_counts"], t["arbs"], t["transportation"], t["title"])


def unwind_triangle_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return unwind_triangle(t["auctions"], t["auction_status"])


def unwind_recovery_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return unwind_recovery(t["auctions"], t["auction_status"])
