"""The sales reports on small tables written out here, each row there for a reason."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from gavel.plans import auctions as views
from gavel.plans import sales
from tests.conftest import data_root
from tests.test_auction_cases import at, rows_of, table, zoned

ARBS = "auction_id long, adj_total_amount decimal(18,2)"
BUDGET = "yr long, mo long, budget_unit_sales long"


def test_title_state_history_keeps_time_order_and_counts_repeats_once(spark):
    title = table(spark, "title", {"id": 1, "auction_id": 7}, {"id": 2, "auction_id": 7, "deleted": True})
    note = lambda title_id, text, when: {"title_id": title_id, "text": text, "created_at": when}
    notes = table(
        spark, "title_note",
        note(1, "Status changed to: Sent", at(3, 2, 0)), note(1, "Status changed to: Sent", at(3, 2, 0)),
        note(1, "Status changed to:_Problem", at(3, 1, 0)), note(2, "Status changed to: Sent ", None),
        note(1, "status changed to: Lost", at(3, 3, 0)), note(9, "Status changed to: Sent", at(3, 3, 0)),
    )
    found = sales.title_state_history(title, notes)
    assert rows_of(found, "auction_id", "change_no", "title_id", "title_state", "previous_state") == [
        (7, 1, 1, "Problem", None), (7, 2, 1, "Sent", "Problem"), (7, 3, 2, "Sent ", None),
    ]


def test_payment_lag_is_elapsed_time_across_a_clock_change(zoned):
    auctions = table(
        zoned, "auctions",
        {"id": 1, "sold": 1, "end_time": at(11, 1, 5), "payment_time": at(11, 1, 7, 30)},
        {"id": 2, "sold": 1, "end_time": at(11, 1, 5)}, {"id": 3, "sold": 0}, {"id": 4},
    )
    found = sales.payment_lag(auctions)
    assert rows_of(found, "auction_id", "lag_hours") == [(1, 2.5), (2, None)]
    # 07:30 UTC is 02:30 in New York, after the repeated hour.
    assert found.where("auction_id = 1").first()["current_payment_dt_est"] == dt.datetime(2026, 11, 1, 2, 30)


def test_monthly_and_daily_counts_are_not_repeated_by_a_revised_budget(spark):
    auctions = table(
        spark, "auctions",
        {"id": 1, "sold": 1, "end_time": at(4, 1, 3)},  # still March in New York
        {"id": 2, "sold": 1, "unwound": 1, "end_time": at(3, 30, 15)}, {"id": 3, "sold": 1}, {"id": 4, "end_time": at(3, 30, 15)},
        {"id": 5, "sold": 1, "end_time": at(5, 2, 15)},
    )
    arbs = spark.createDataFrame([(1, None), (1, None), (4, None)], ARBS)
    budget = spark.createDataFrame([(2026, 3, 100), (2026, 3, 200)], BUDGET)
    monthly = sales.arbitration_rate_monthly(auctions, arbs, budget)
    assert rows_of(monthly, *monthly.columns) == [(2026, 3, 2, 1, 0.5, 100), (2026, 3, 2, 1, 0.5, 200), (2026, 5, 1, 0, 0.0, None)]

    days = [(dt.date(2026, 3, 30), 1.0, 1.0), (dt.date(2026, 3, 31), 1.0, 2.0), (dt.date(2026, 6, 1), 0.0, 0.0)]
    calendar = spark.createDataFrame(days, "date date, work_day_value double, cumulative_work_days double")
    daily = sales.sales_pace_daily(auctions, calendar, budget.where("budget_unit_sales = 100"))
    assert rows_of(daily.drop("work_day_value", "cumulative_work_days"), F.col("sale_date").cast("string"), *daily.columns[3:]) == [
        ("2026-03-30", 1, 1, 1, 100, 50.0), ("2026-03-31", 1, 0, 2, 100, 100.0),
        ("2026-05-02", 1, 0, 1, None, None), ("2026-06-01", 0, 0, 0, None, None),
    ]


def test_seller_scorecard_counts_each_auction_once(spark):
    auctions = table(
        spark, "auctions",
        {"id": 1, "dealer_id": 5, "sold": 1, "unwound": 1}, {"id": 2, "dealer_id": 5, "sold": 1}, {"id": 3, "dealer_id": 5},
        {"id": 4, "sold": 0},
    )
    title = table(spark, "title", *({"id": i, "auction_id": 3, "title_state": "problem"} for i in (1, 2)))
    arbs = spark.createDataFrame([(1, Decimal("1.10")), (1, Decimal("2.20")), (3, Decimal("4.00")), (9, Decimal("8.00"))], ARBS)
    found = sales.seller_scorecard(auctions, title, table(spark, "title_note"), arbs)
    assert rows_of(found, *found.columns) == [
        (5, 3, 2, 1, 1, 1, 0.5, Decimal("7.30")), (None, 1, 0, 0, 0, 0, None, None),
    ]


def test_repeated_auctions_agree_with_the_fact_itself(spark):
    base = str(data_root() / "odd")
    fact = views.auction_fact_query(spark, base).groupBy("auction_id").count().where("count > 1")
    found = sales.fact_repeated_auctions_query(spark, base)
    assert rows_of(found, "auction_id", "fact_rows") == rows_of(fact, "auction_id", "count")
