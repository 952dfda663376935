"""Auction denormalization views: titles, resolutions and the wide auction fact.

Each view is a function from DataFrames to a DataFrame, so the three compose
into one logical plan that Catalyst optimizes as a whole. Every join is an
equi-join on ``auction_id`` (or ``vin``), and the many-row sides are reduced
to at most one row per key before they are joined, except where repeated
matches are part of the result (several answers to question 78, several
arbitration or transport rows, a month budgeted twice).

New York readings are ``TIMESTAMP_NTZ`` wall clocks computed *before* any
MIN/MAX, so in the repeated autumn hour the comparison is between readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.times import local_date, local_reading
from gavel.operators.denorm import (
    bool_to_flag,
    earliest,
    enrich,
    extreme_id,
    first_per_key,
    flag_from_keys,
    last_per_key,
    live_rows,
    matching_keys,
    milestones,
    with_all_matches,
)
from gavel.session import run_dir
from gavel.sources.files import publish_table, read_published
from gavel.sources.tables import Tables

# Dealer that relists unwound vehicles (the house dealer).
HOUSE_DEALER_ID = 4308
# Condition-report question asking whether the title is attached.
TITLE_ATTACHED_QUESTION = 78
# Status names of an unwind end with this text (case-sensitive).
UNWIND_SUFFIX = "unwound"
# Title states that mark a problem title.
PROBLEM_TITLE_STATES = ["problem", "bp", "rts", "unwound", "hr48", "at_platform_unwound"]
# A status-change note starts with this prefix; the new state is read from
# the 20th character on (the 19th may be anything).
STATUS_CHANGE_PREFIX = "Status changed to:"
NOTED_STATE_POSITION = 20
# Noted states that mark a problem title.
PROBLEM_NOTED_STATES = [
    "Returned to Seller",
    "Problem",
    "Buyer Problem",
    "48 Hour Notice",
    "Returned to Seller Unwound",
]


# --------------------------------------------------------------------------
# Status history: unwinds and relists
# --------------------------------------------------------------------------


def unwind_statuses(auction_status: DataFrame) -> DataFrame:
    """Status rows whose name ends with exactly ``unwound`` (null never matches)."""
    return auction_status.filter(F.col("status_name").endswith(UNWIND_SUFFIX))


def first_unwind_status_id(auction_status: DataFrame) -> DataFrame:
    """Per auction, the lowest id among its unwind statuses."""
    return extreme_id(unwind_statuses(auction_status), "auction_id", "id", lowest=True, name="min_id")


def first_unwind_per_auction(auction_status: DataFrame) -> DataFrame:
    """Per auction, its lowest-id unwind status (not the earliest by time)."""
    first = first_per_key(unwind_statuses(auction_status), "auction_id", by="id")
    return first.select(
        "auction_id",
        F.col("id").alias("status_id"),
        "status_name",
        local_reading("time").alias("unwound_dt_est"),
        F.col("notes").alias("unwound_notes"),
    )


def house_dealer_auctions(auctions: DataFrame, dealer_id: int = HOUSE_DEALER_ID) -> DataFrame:
    """Auctions listed by ``dealer_id`` with their New York end time."""
    return auctions.filter(F.col("dealer_id") == F.lit(dealer_id)).select(
        "id", "vin", "end_time", local_reading("end_time").alias("end_dt_est")
    )


def house_relist_times(auctions: DataFrame, dealer_id: int = HOUSE_DEALER_ID) -> DataFrame:
    """Per vin (exact match, null vin its own group), the earliest New York end
    time among the house dealer's auctions."""
    house = auctions.filter(F.col("dealer_id") == F.lit(dealer_id))
    return earliest(house, "vin", local_reading("end_time"), "relist_dt_est")


def auction_relist(auctions: DataFrame, dealer_id: int = HOUSE_DEALER_ID) -> DataFrame:
    """Every auction with the earliest house-dealer end time of the same vin.

    The relist side holds one row per vin, so the join never repeats an
    auction; a null vin matches nothing.
    """
    relist = house_relist_times(auctions, dealer_id)
    return (
        auctions.select(F.col("id").alias("auction_id"), "vin", "dealer_id")
        .join(relist, "vin", "left")
        .select("auction_id", "vin", "dealer_id", "relist_dt_est")
    )


def resolutions_denorm(auctions: DataFrame, auction_status: DataFrame, dealer_id: int = HOUSE_DEALER_ID) -> DataFrame:
    """Per unwound auction: first unwind (by status id) and house-dealer relist time.

    The relist time may precede the unwind and may be the auction's own end:
    it is the earliest house-dealer listing of the vehicle, not the next one.
    """
    first = first_per_key(unwind_statuses(auction_status), "auction_id", by="id").select(
        "auction_id",
        local_reading("time").alias("unwound_dt_est"),
        F.col("notes").alias("unwound_notes"),
    )
    known = auctions.select(F.col("id").alias("auction_id"), "vin")
    return (
        known.join(first, "auction_id", "inner")
        .join(house_relist_times(auctions, dealer_id), "vin", "left")
        .select("auction_id", "unwound_dt_est", "unwound_notes", "relist_dt_est")
    )


# --------------------------------------------------------------------------
# Titles
# --------------------------------------------------------------------------


def live_titles(title: DataFrame) -> DataFrame:
    """Titles that are neither deleted nor unwound; a null flag is not live."""
    return live_rows(title, ["deleted", "unwound"])


def last_live_title_id(title: DataFrame) -> DataFrame:
    """Per auction, the highest id among its live titles."""
    return extreme_id(live_titles(title), "auction_id", "id", lowest=False, name="max_id")


def current_title_state(title: DataFrame) -> DataFrame:
    """Per auction, the newest live title as stored (a null state stays null)."""
    return last_per_key(live_titles(title), "auction_id", by="id").select(
        "auction_id", F.col("id").alias("title_id"), "title_state", "seller_payment_date"
    )


def title_milestones(title: DataFrame) -> DataFrame:
    """Per auction, three independent latest New York readings over titles not deleted."""
    not_deleted = live_rows(title, ["deleted"])
    return milestones(
        not_deleted,
        "auction_id",
        {
            "max_seller_payment_dt_est": local_reading("seller_payment_date"),
            "max_title_sent_dt_est": local_reading("title_sent_date"),
            "max_title_recd_dt_est": local_reading("title_received_date"),
        },
    )


def is_problem_note(text_col: str = "text"):
    """A status-change note whose noted state is a problem state (case-sensitive)."""
    text = F.col(text_col)
    return text.startswith(STATUS_CHANGE_PREFIX) & F.substr(text, F.lit(NOTED_STATE_POSITION)).isin(
        PROBLEM_NOTED_STATES
    )


def problem_title_notes(title_note: DataFrame) -> DataFrame:
    """Notes recording a change to a problem status, repeated rows kept."""
    return title_note.filter(is_problem_note()).select(
        "title_id", "text", F.substr(F.col("text"), F.lit(NOTED_STATE_POSITION)).alias("noted_state")
    )


def problem_titles(title: DataFrame, title_note: DataFrame) -> DataFrame:
    """Titles that are problems by state or by any note, with which test held.

    Notes are filtered first and reduced to distinct title ids, so the join
    to titles is many-to-one and never multiplies titles.
    """
    note_hits = matching_keys(title_note, "title_id", is_problem_note())
    flagged = flag_from_keys(title, "id", note_hits, "title_id", "by_note").withColumn(
        "by_state", F.coalesce(F.col("title_state").isin(PROBLEM_TITLE_STATES), F.lit(False))
    )
    return flagged.filter(F.col("by_state") | F.col("by_note")).select(
        F.col("id").alias("title_id"), "auction_id", "title_state", "by_state", "by_note"
    )


def _problem_auction_ids(title: DataFrame, title_note: DataFrame) -> DataFrame:
    return problem_titles(title, title_note).select("auction_id").distinct()


def title_problem_ever(auctions: DataFrame, title: DataFrame, title_note: DataFrame) -> DataFrame:
    """Every auction, 1 if any of its titles (deleted or not) is a problem title, else 0."""
    known = auctions.select(F.col("id").alias("auction_id"))
    flagged = flag_from_keys(known, "auction_id", _problem_auction_ids(title, title_note), "auction_id", "_p")
    return flagged.select("auction_id", bool_to_flag(F.col("_p")).alias("title_problem_ever"))


def title_attached_answers(auctions: DataFrame, condition_report_answers: DataFrame) -> DataFrame:
    """Every auction, once per answer to question 78 (repeated answers kept)."""
    answers = condition_report_answers.filter(F.col("question_id") == F.lit(TITLE_ATTACHED_QUESTION)).select(
        "auction_id", "yes_no"
    )
    known = auctions.select(F.col("id").alias("auction_id"))
    return with_all_matches(known, "auction_id", answers).select(
        "auction_id", "yes_no", bool_to_flag(F.col("yes_no")).alias("title_attached")
    )


def titles_denorm(
    auctions: DataFrame, title: DataFrame, title_note: DataFrame, condition_report_answers: DataFrame
) -> DataFrame:
    """Per auction with a title not deleted: milestones, current state and two flags.

    Three different title sets are used on purpose: not deleted (milestones),
    live (current state) and all (problem flag). Two answers to question 78
    give two rows.
    """
    answers = condition_report_answers.filter(F.col("question_id") == F.lit(TITLE_ATTACHED_QUESTION)).select(
        "auction_id", "yes_no"
    )
    current = current_title_state(title).select("auction_id", "title_state", "seller_payment_date")
    joined = (
        auctions.select(F.col("id").alias("auction_id"))
        .join(title_milestones(title), "auction_id", "inner")
        .join(current, "auction_id", "left")
    )
    known = auctions.select(F.col("id").alias("auction_id"))
    joined = with_all_matches(joined, "auction_id", answers, known)
    joined = flag_from_keys(joined, "auction_id", _problem_auction_ids(title, title_note), "auction_id", "_p")
    return joined.select(
        "auction_id",
        "max_seller_payment_dt_est",
        "max_title_sent_dt_est",
        "max_title_recd_dt_est",
        "title_state",
        "seller_payment_date",
        bool_to_flag(F.col("yes_no")).alias("title_attached"),
        bool_to_flag(F.col("_p")).alias("title_problem_ever"),
    )


def unwound_title_problems(resolutions: DataFrame, titles: DataFrame) -> DataFrame:
    """Unwound auctions beside their title state and problem flag."""
    return resolutions.join(titles.select("auction_id", "title_state", "title_problem_ever"), "auction_id", "left").select(
        "auction_id", "unwound_dt_est", "relist_dt_est", "title_state", "title_problem_ever"
    )


# --------------------------------------------------------------------------
# Calendars and the wide fact
# --------------------------------------------------------------------------
#
# The finance calendar has one row per day and the budget one row per month
# (two for a revised month). Spark broadcasts both while they are small.


def auction_local_times(auctions: DataFrame) -> DataFrame:
    """End and start instants as New York readings, and the New York end date."""
    end_est = local_reading("end_time")
    return auctions.select(
        F.col("id").alias("auction_id"),
        "end_time",
        end_est.alias("end_dt_est"),
        local_reading("start_time").alias("start_dt_est"),
        F.to_date(end_est).alias("end_date_est"),
    )


def auction_work_calendar(auctions: DataFrame, working_day_counts: DataFrame) -> DataFrame:
    """Every auction with the working-day values of its New York end date."""
    cal = working_day_counts.select("date", "work_day_value", "cumulative_work_days")
    base = auctions.select(F.col("id").alias("auction_id"), "end_time", local_date("end_time").alias("auction_date_est"))
    return base.join(cal, base["auction_date_est"] == cal["date"], "left").select(
        "auction_id", "end_time", "auction_date_est", "work_day_value", "cumulative_work_days"
    )


def auction_monthly_budget(auctions: DataFrame, kpi_monthly_values: DataFrame) -> DataFrame:
    """Every auction with the budget rows of its New York end month."""
    d = local_date("end_time")
    base = auctions.select(
        F.col("id").alias("auction_id"),
        F.year(d).cast("bigint").alias("auction_year"),
        F.month(d).cast("bigint").alias("auction_month"),
    )
    budget = kpi_monthly_values.select("yr", "mo", "budget_unit_sales")
    cond = (base["auction_year"] == budget["yr"]) & (base["auction_month"] == budget["mo"])
    return base.join(budget, cond, "left").select("auction_id", "auction_year", "auction_month", "budget_unit_sales")


def auction_post_sale(auctions: DataFrame, arbs: DataFrame, transportation: DataFrame) -> DataFrame:
    """Every auction beside each combination of its arbitration and transport rows."""
    base = auctions.select(F.col("id").alias("auction_id"))
    return with_all_matches(with_all_matches(base, "auction_id", arbs), "auction_id", transportation, base)


FACT_COLUMNS = [
    "auction_id", "s_dealer_id", "b_dealer_id", "auction_year", "auction_month", "auction_week",
    "auction_end_dt_est", "sold", "unwound", "status", "vin", "green_light", "auction_start_dt_est",
    "seller_dealership_name", "auction_status_updated_time", "work_day_value", "cumulative_work_days",
    "max_seller_payment_dt_est", "max_title_sent_dt_est", "max_title_recd_dt_est", "title_attached",
    "title_problem_ever", "title_state", "seller_payment_date", "current_payment_dt_est",
    "current_payment_status", "current_payment_method", "arbitration_id", "adj_platform_check_amount",
    "adj_platform_credit_amount", "adj_platform_bought_amount", "any_valid", "perc_valid", "any_avoidable",
    "perc_avoidable", "is_open", "adj_total_amount", "avoidable_adj_amount", "arb_open_dt_est",
    "arb_close_dt_est", "any_goodwill", "goodwill_amount", "platform_purchased_adj_amount",
    "unwound_dt_est", "relist_dt_est", "unwound_notes", "requested_dt_est", "assigned_dt_est",
    "delivered_dt_est", "price_charged_to_customer", "price_paid", "picked_up_dt_est", "created_dt_est",
    "posted_dt_est", "distance", "budget_unit_sales",
]


def auction_fact(
    auctions: DataFrame,
    working_day_counts: DataFrame,
    kpi_monthly_values: DataFrame,
    titles: DataFrame,
    resolutions: DataFrame,
    arbs: DataFrame,
    transportation: DataFrame,
) -> DataFrame:
    """The 56-column auction fact: every auction, no filter.

    Right sides with repeated keys repeat the auction; sides with no match
    give nulls, so an auction without a live title has null title flags.
    The many-row sides (arbitrations, transports) are joined first, in a
    form whose skewed keys adaptive execution can split; the title and
    resolution views follow as left joins, where repeated auctions are on
    the preserved side and can be split too. (The title view repeats an
    auction only per repeated title-attached answer.)
    """
    end_date = local_date("end_time")
    base = auctions.select(
        F.col("id").alias("auction_id"),
        F.col("dealer_id").alias("s_dealer_id"),
        F.col("buyer_dealer_id").alias("b_dealer_id"),
        F.year(end_date).cast("bigint").alias("auction_year"),
        F.month(end_date).cast("bigint").alias("auction_month"),
        F.weekofyear(end_date).cast("bigint").alias("auction_week"),
        local_reading("end_time").alias("auction_end_dt_est"),
        "sold",
        "unwound",
        "status",
        "vin",
        "green_light",
        local_reading("start_time").alias("auction_start_dt_est"),
        "seller_dealership_name",
        F.col("status_updated_time").alias("auction_status_updated_time"),
        local_reading("payment_time").alias("current_payment_dt_est"),
        F.col("payment_status").alias("current_payment_status"),
        F.col("payment_method").alias("current_payment_method"),
        "arbitration_id",
        end_date.alias("_end_date"),
    )
    cal = working_day_counts.select(F.col("date").alias("_cal_date"), "work_day_value", "cumulative_work_days")
    budget = kpi_monthly_values.select(F.col("yr").alias("_yr"), F.col("mo").alias("_mo"), "budget_unit_sales")
    fact = base.join(cal, base["_end_date"] == cal["_cal_date"], "left")
    fact = fact.join(budget, (fact["auction_year"] == budget["_yr"]) & (fact["auction_month"] == budget["_mo"]), "left")
    known = auctions.select(F.col("id").alias("auction_id"))
    for side in (arbs, transportation):
        fact = with_all_matches(fact, "auction_id", side, known)
    fact = enrich(fact, "auction_id", titles, resolutions)
    return fact.select(*FACT_COLUMNS)


# --------------------------------------------------------------------------
# Lookups
# --------------------------------------------------------------------------


def bounded_column_read(df: DataFrame, columns: list[str], n: int = 100) -> DataFrame:
    """Chosen columns of at most ``n`` rows, in no particular order (a limit
    pushed into the scan, not a sort)."""
    return df.select(*columns).limit(n)


def first_match_lookup(auctions: DataFrame, dealer_id: int = HOUSE_DEALER_ID) -> DataFrame:
    """The lowest-id auction of ``dealer_id``; no row when the dealer has none."""
    return (
        auctions.filter(F.col("dealer_id") == F.lit(dealer_id))
        .select("dealer_id", F.col("id").alias("auction_id"), "seller_dealership_name")
        .orderBy("auction_id")
        .limit(1)
    )


# --------------------------------------------------------------------------
# Jobs over a directory of tables: (spark, base_dir) -> DataFrame
# --------------------------------------------------------------------------


def titles_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return titles_denorm(t["auctions"], t["title"], t["title_note"], t["condition_report_answers"])


def resolutions_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return resolutions_denorm(t["auctions"], t["auction_status"])


def auction_fact_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return auction_fact(
        t["auctions"],
        t["working_day_counts"],
        t["kpi_monthly_values"],
        titles_query(spark, base_dir),
        resolutions_query(spark, base_dir),
        t["arbs"],
        t["transportation"],
    )


def first_unwind_per_auction_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_unwind_per_auction(Tables(spark, base_dir)["auction_status"])


def first_unwind_status_id_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_unwind_status_id(Tables(spark, base_dir)["auction_status"])


def unwind_statuses_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return unwind_statuses(Tables(spark, base_dir)["auction_status"])


def current_title_state_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_title_state(Tables(spark, base_dir)["title"])


def title_milestones_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return title_milestones(Tables(spark, base_dir)["title"])


def live_titles_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return live_titles(Tables(spark, base_dir)["title"])


def last_live_title_id_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return last_live_title_id(Tables(spark, base_dir)["title"])


def house_dealer_auctions_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return house_dealer_auctions(Tables(spark, base_dir)["auctions"])


def house_relist_times_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return house_relist_times(Tables(spark, base_dir)["auctions"])


def auction_relist_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return auction_relist(Tables(spark, base_dir)["auctions"])


def title_problem_ever_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return title_problem_ever(t["auctions"], t["title"], t["title_note"])


def title_attached_answers_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return title_attached_answers(t["auctions"], t["condition_report_answers"])


def problem_title_notes_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return problem_title_notes(Tables(spark, base_dir)["title_note"])


def problem_titles_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return problem_titles(t["title"], t["title_note"])


def auction_work_calendar_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return auction_work_calendar(t["auctions"], t["working_day_counts"])


def auction_monthly_budget_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return auction_monthly_budget(t["auctions"], t["kpi_monthly_values"])


def auction_local_times_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return auction_local_times(Tables(spark, base_dir)["auctions"])


def unwound_title_problems_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return unwound_title_problems(resolutions_query(spark, base_dir), titles_query(spark, base_dir))


def auction_post_sale_query(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return auction_post_sale(t["auctions"], t["arbs"], t["transportation"])


def bounded_column_read_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return bounded_column_read(Tables(spark, base_dir)["auctions"], ["vin", "dealer_id", "status"], 100)


def first_match_lookup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_match_lookup(Tables(spark, base_dir)["auctions"])


# --------------------------------------------------------------------------
# Scheduled refresh
# --------------------------------------------------------------------------


def denorm_refresh(spark: SparkSession, base_dir: str, target_dir: str) -> DataFrame:
    """Rebuilds and publishes ``titles``, ``resolutions`` and ``auction_fact``
    below ``target_dir``, each as a new version that replaces the previous one
    for readers once it is complete (see ``read_published``).

    The fact is built from the titles and resolutions just published, which
    also cuts the lineage between the three writes. Returns one row per table
    with its row count after the run.
    """
    t = Tables(spark, base_dir)
    target = target_dir.rstrip("/")
    paths = {name: f"{target}/{name}" for name in ("titles", "resolutions", "auction_fact")}
    publish_table(
        titles_denorm(t["auctions"], t["title"], t["title_note"], t["condition_report_answers"]), paths["titles"], "titles"
    )
    publish_table(resolutions_denorm(t["auctions"], t["auction_status"]), paths["resolutions"], "resolutions")
    fact = auction_fact(
        t["auctions"],
        t["working_day_counts"],
        t["kpi_monthly_values"],
        read_published(spark, paths["titles"]),
        read_published(spark, paths["resolutions"]),
        t["arbs"],
        t["transportation"],
    )
    publish_table(fact, paths["auction_fact"], "auction_fact")
    counts = [
        read_published(spark, path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, path in paths.items()
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def denorm_refresh_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return denorm_refresh(spark, base_dir, run_dir(spark, "denorm_refresh"))
