"""Sales reports: payments, arbitration, pace against budget, dealers, titles and repeats in the wide fact.

Every count is taken per auction before anything that can repeat an auction is
joined, so no report counts one twice, and an auction with very many rows on
one side is summed up before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from gavel.functions.times import local_date, local_reading
from gavel.operators.denorm import live_rows
from gavel.plans.auctions import (
    NOTED_STATE_POSITION,
    STATUS_CHANGE_PREFIX,
    TITLE_ATTACHED_QUESTION,
    title_problem_ever,
)
from gavel.sources.tables import Tables

MICROSECONDS_PER_HOUR = 3_600_000_000


def _number_where(condition: Column) -> Column:
    """How many rows of a group meet the condition; null does not."""
    return F.count(F.when(condition, 1))


def _months(dates: Column) -> dict[str, Column]:
    return {"auction_year": F.year(dates).cast("bigint"), "auction_month": F.month(dates).cast("bigint")}


def _with_budget(monthly: DataFrame, kpi_monthly_values: DataFrame) -> DataFrame:
    """Each row beside every budget of its month; a revised budget repeats the row."""
    budget = kpi_monthly_values.select(
        F.col("yr").alias("auction_year"), F.col("mo").alias("auction_month"), "budget_unit_sales"
    )
    return monthly.join(budget, ["auction_year", "auction_month"], "left")


def title_state_history(title: DataFrame, title_note: DataFrame) -> DataFrame:
    """Per auction, every change of title state that a note records, numbered in time order."""
    changes = title_note.where(F.col("text").startswith(STATUS_CHANGE_PREFIX)).distinct()
    changes = changes.select(
        "title_id", F.substr("text", F.lit(NOTED_STATE_POSITION)).alias("title_state"), F.col("created_at").alias("changed_at")
    )
    known = title.select(F.col("id").alias("title_id"), "auction_id")
    in_time = [F.col("changed_at").asc_nulls_last(), F.col("title_id"), F.col("title_state")]
    auction = Window.partitionBy("auction_id").orderBy(*in_time)
    same_title = Window.partitionBy("auction_id", "title_id").orderBy(*in_time)
    return changes.join(known, "title_id").select(
        "auction_id",
        F.row_number().over(auction).cast("bigint").alias("change_no"),
        "title_id",
        "changed_at",
        "title_state",
        F.lag("title_state").over(same_title).alias("previous_state"),
    )


def payment_lag(auctions: DataFrame) -> DataFrame:
    """Per sold auction, the hours that passed from its end to its payment, whatever the clocks did meanwhile."""
    passed = F.unix_micros("payment_time") - F.unix_micros("end_time")
    return auctions.where("sold = 1").select(
        F.col("id").alias("auction_id"),
        local_reading("end_time").alias("auction_end_dt_est"),
        local_reading("payment_time").alias("current_payment_dt_est"),
        F.col("payment_status").alias("current_payment_status"),
        (passed / MICROSECONDS_PER_HOUR).alias("lag_hours"),
    )


def arbitration_rate_monthly(auctions: DataFrame, arbs: DataFrame, kpi_monthly_values: DataFrame) -> DataFrame:
    """Per New York end month, the share of sold auctions that went to arbitration, beside the month's budget."""
    sold = auctions.where("sold = 1 AND end_time IS NOT NULL").select("id", *[
        c.alias(name) for name, c in _months(local_date("end_time")).items()
    ])
    arbitrated = arbs.select(F.col("auction_id").alias("id"), F.lit(1).alias("arbitrated")).distinct()
    monthly = sold.join(arbitrated, "id", "left").groupBy("auction_year", "auction_month").agg(
        F.count("*").alias("sold_auctions"), F.count("arbitrated").alias("arbitrated_auctions")
    )
    monthly = monthly.withColumn("arbitrated_share", F.col("arbitrated_auctions") / F.col("sold_auctions"))
    return _with_budget(monthly, kpi_monthly_values).select(
        "auction_year", "auction_month", "sold_auctions", "arbitrated_auctions", "arbitrated_share", "budget_unit_sales"
    )


def sales_pace_daily(auctions: DataFrame, working_day_counts: DataFrame, kpi_monthly_values: DataFrame) -> DataFrame:
    """Units sold per New York day and month to date, against the budget spread over the month's working days."""
    sold = auctions.where("sold = 1 AND end_time IS NOT NULL").groupBy(local_date("end_time").alias("date"))
    sold = sold.agg(F.count("*").alias("units_sold"), _number_where(F.col("unwound") == 1).alias("units_unwound"))
    calendar = working_day_counts.select("date", "work_day_value", "cumulative_work_days")
    days = calendar.join(sold, "date", "full").fillna(0, ["units_sold", "units_unwound"]).withColumns(_months(F.col("date")))
    month = Window.partitionBy("auction_year", "auction_month")
    days = days.withColumns(
        {
            "mtd_units_sold": F.sum("units_sold").over(month.orderBy("date")),
            "_month_days": F.max("cumulative_work_days").over(month),
        }
    )
    share = F.try_divide(F.col("budget_unit_sales") * F.col("cumulative_work_days"), F.col("_month_days"))
    return _with_budget(days, kpi_monthly_values).select(
        F.col("date").alias("sale_date"), "work_day_value", "cumulative_work_days", "units_sold", "units_unwound",
        "mtd_units_sold", "budget_unit_sales", share.alias("budget_to_date"),
    )


def seller_scorecard(auctions: DataFrame, title: DataFrame, title_note: DataFrame, arbs: DataFrame) -> DataFrame:
    """Per selling dealer, how many auctions were sold, unwound, arbitrated or had title problems, and arbitration's cost.

    Auctions without a dealer form one row.
    """
    costs = arbs.groupBy("auction_id").agg(F.sum("adj_total_amount").alias("cost"), F.lit(True).alias("arbitrated"))
    problems = title_problem_ever(auctions, title, title_note)
    each = auctions.select(F.col("id").alias("auction_id"), F.col("dealer_id").alias("s_dealer_id"), "sold", "unwound")
    each = each.join(costs, "auction_id", "left").join(problems, "auction_id", "left")
    sold = F.col("sold") == 1
    found = each.groupBy("s_dealer_id").agg(
        F.count("*").alias("auctions"),
        _number_where(sold).alias("sold"),
        _number_where(sold & (F.col("unwound") == 1)).alias("unwound"),
        _number_where(sold & F.col("arbitrated")).alias("arbitrated"),
        _number_where(F.col("title_problem_ever") == 1).alias("title_problems"),
        F.sum("cost").cast(T.DecimalType(28, 2)).alias("adj_total_amount"),
    )
    return found.select(
        "s_dealer_id", "auctions", "sold", "unwound", "arbitrated", "title_problems",
        F.try_divide("unwound", "sold").alias("unwound_share"), "adj_total_amount",
    )


def fact_repeated_auctions(
    auctions: DataFrame,
    title: DataFrame,
    condition_report_answers: DataFrame,
    arbs: DataFrame,
    transportation: DataFrame,
    kpi_monthly_values: DataFrame,
) -> DataFrame:
    """Auctions that the wide fact repeats, with the number of rows that each input gives them.

    The fact itself is not built: its row count per auction is the product of
    its inputs' counts. Repeated answers count only for auctions that the titles
    view holds.
    """
    titled = live_rows(title, ["deleted"]).select("auction_id").distinct()
    answers = condition_report_answers.where(F.col("question_id") == TITLE_ATTACHED_QUESTION).join(titled, "auction_id", "left_semi")
    found = auctions.select(F.col("id").alias("auction_id"), *[
        c.alias(name) for name, c in _months(local_date("end_time")).items()
    ])
    for name, side in (("title_rows", answers), ("arbs_rows", arbs), ("transportation_rows", transportation)):
        found = found.join(side.groupBy("auction_id").agg(F.count("*").alias(name)), "auction_id", "left")
    budgets = kpi_monthly_values.groupBy(F.col("yr").alias("auction_year"), F.col("mo").alias("auction_month"))
    found = found.join(budgets.agg(F.count("*").alias("budget_rows")), ["auction_year", "auction_month"], "left")
    inputs = ["title_rows", "arbs_rows", "transportation_rows", "budget_rows"]
    found = found.fillna(1, inputs).withColumn("fact_rows", F.expr(" * ".join(inputs)))
    return found.where("fact_rows > 1").select("auction_id", "fact_rows", *inputs)


# --------------------------------------------------------------------------
# Jobs over a directory of tables: (spark, base_dir) -> DataFrame
# --------------------------------------------------------------------------


def title_state_history_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return title_state_history(t["title"], t["title_note"])


def payment_lag_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return payment_lag(Tables(spark, base_dir)["auctions"])


def arbitration_rate_monthly_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return arbitration_rate_monthly(t["auctions"], t["arbs"], t["kpi_monthly_values"])


def sales_pace_daily_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return sales_pace_daily(t["auctions"], t["working_day_counts"], t["kpi_monthly_values"])


def seller_scorecard_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return seller_scorecard(t["auctions"], t["title"], t["title_note"], t["arbs"])


def fact_repeated_auctions_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return fact_repeated_auctions(
        t["auctions"], t["title"], t["condition_report_answers"], t["arbs"], t["transportation"], t["kpi_monthly_values"]
    )
