"""The composed auction views on small tables written out here, each row there for a reason."""

import datetime as dt

import pytest

from gavel.plans import auctions as views

UTC = dt.timezone.utc
SCHEMAS = {
    "auctions": """id long, vin string, dealer_id long, end_time timestamp, start_time timestamp, status string, sold long,
        unwound long, green_light boolean, seller_dealership_name string, status_updated_time timestamp,
        arbitration_id long, buyer_dealer_id long, payment_time timestamp, payment_status string, payment_method string""",
    "title": """id long, auction_id long, title_state string, deleted boolean, unwound boolean, seller_payment_date timestamp,
        title_sent_date timestamp, title_received_date timestamp""",
    "title_note": "title_id long, text string, created_at timestamp",
    "answers": "auction_id long, question_id long, yes_no boolean",
    "auction_status": "id long, auction_id long, status_name string, notes string, time timestamp",
}


def table(spark, name, *rows):
    """The named columns of each row; the others are null."""
    empty = spark.createDataFrame([], SCHEMAS[name])
    return spark.createDataFrame([tuple(row.get(c) for c in empty.columns) for row in rows], empty.schema)


def at(month, day, hour, minute=0):
    return dt.datetime(2026, month, day, hour, minute, tzinfo=UTC)


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


@pytest.fixture(params=["UTC", "America/New_York", "America/Los_Angeles"])
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def titles(spark):
    auctions = table(spark, "auctions", *({"id": i} for i in range(1, 7)))
    title = table(
        spark,
        "title",
        # Auction 1: the newest live title counts, but the milestones come from all that are not deleted.
        {"id": 1, "auction_id": 1, "title_state": "sent", "deleted": False, "unwound": False, "title_sent_date": at(11, 1, 5, 30)},
        {"id": 2, "auction_id": 1, "title_state": None, "deleted": False, "unwound": False, "title_sent_date": at(11, 1, 6, 10)},
        {"id": 3, "auction_id": 1, "title_state": "late", "deleted": False, "unwound": True},
        # Auction 2: a null flag is not live and gives no milestones, so it has no row at all.
        {"id": 4, "auction_id": 2, "title_state": "sent", "deleted": None, "unwound": False},
        # Auction 3: a deleted title still counts as a problem; its live one gives the state.
        {"id": 5, "auction_id": 3, "title_state": "bp", "deleted": True, "unwound": False},
        {"id": 6, "auction_id": 3, "title_state": "ok", "deleted": False, "unwound": False},
        {"id": 7, "auction_id": 4, "title_state": "ok", "deleted": False, "unwound": False},
        {"id": 8, "auction_id": 5, "title_state": "ok", "deleted": False, "unwound": False},
    )
    notes = table(
        spark,
        "title_note",
        # The 19th character may be anything; the state begins at the 20th.
        {"title_id": 7, "text": "Status changed to:_Problem"},
        {"title_id": 8, "text": "Status changed to:Problem"},
        {"title_id": 8, "text": "Status changed to: problem"},
        {"title_id": 8, "text": None},
    )
    answers = table(
        spark,
        "answers",
        {"auction_id": 1, "question_id": 78, "yes_no": True},
        {"auction_id": 1, "question_id": 78, "yes_no": None},
        {"auction_id": 3, "question_id": 77, "yes_no": True},
    )
    return auctions, title, notes, answers


def test_titles_by_auction(zoned):
    got = views.titles_denorm(*titles(zoned))
    assert rows_of(got, "auction_id", "title_state", "title_attached", "title_problem_ever") == [
        (1, None, 0, 0),
        (1, None, 1, 0),
        (3, "ok", 0, 1),
        (4, "ok", 0, 1),
        (5, "ok", 0, 0),
    ]
    # 05:30 UTC is 01:30 in daylight time, 06:10 is 01:10 an hour later: the latest reading wins, not the latest instant.
    sent = {r.s for r in got.where("auction_id = 1").selectExpr("CAST(max_title_sent_dt_est AS string) AS s").collect()}
    assert sent == {"2026-11-01 01:30:00"}


def test_problem_titles_flag_every_auction(spark):
    auctions, title, notes, _ = titles(spark)
    got = views.title_problem_ever(auctions, title, notes)
    assert rows_of(got, "auction_id", "title_problem_ever") == [(1, 0), (2, 0), (3, 1), (4, 1), (5, 0), (6, 0)]


def test_resolutions_take_the_lowest_id_and_the_house_relist(zoned):
    house = views.HOUSE_DEALER_ID
    auctions = table(
        zoned,
        "auctions",
        {"id": 1, "vin": "A", "dealer_id": 5},
        {"id": 2, "vin": "A", "dealer_id": house, "end_time": at(3, 8, 7, 30)},
        {"id": 3, "vin": None, "dealer_id": 5},
        {"id": 4, "vin": None, "dealer_id": house, "end_time": at(3, 1, 7)},
        {"id": 5, "vin": "B", "dealer_id": 5},
    )
    status = table(
        zoned,
        "auction_status",
        # The lowest id counts, though its time is later.
        {"id": 10, "auction_id": 1, "status_name": "sale unwound", "notes": "first", "time": at(3, 8, 6, 30)},
        {"id": 11, "auction_id": 1, "status_name": "unwound", "notes": "second", "time": at(3, 1, 6)},
        {"id": 12, "auction_id": 3, "status_name": "unwound", "notes": None, "time": at(3, 8, 7)},
        {"id": 13, "auction_id": 5, "status_name": "Unwound later", "notes": "no suffix", "time": at(3, 1, 6)},
    )
    got = views.resolutions_denorm(auctions, status).selectExpr(
        "auction_id", "CAST(unwound_dt_est AS string)", "unwound_notes", "CAST(relist_dt_est AS string)"
    )
    # 02:30 does not exist in New York on March 8; a null vin matches nothing.
    assert rows_of(got, "*") == [
        (1, "2026-03-08 01:30:00", "first", "2026-03-08 03:30:00"),
        (3, "2026-03-08 03:00:00", None, None),
    ]


def test_first_unwind_and_current_title(spark):
    status = table(
        spark,
        "auction_status",
        {"id": 7, "auction_id": 1, "status_name": "unwound", "notes": "b", "time": at(7, 1, 12)},
        {"id": 5, "auction_id": 1, "status_name": "arb_unwound", "notes": "a", "time": at(7, 2, 12)},
        {"id": 1, "auction_id": 1, "status_name": "unwound ", "notes": "blank at the end", "time": at(7, 1, 1)},
        {"id": 2, "auction_id": 2, "status_name": None},
    )
    got = views.first_unwind_per_auction(status).selectExpr("* EXCEPT (unwound_dt_est)", "CAST(unwound_dt_est AS string) AS at")
    assert [tuple(r) for r in got.collect()] == [(1, 5, "arb_unwound", "a", "2026-07-02 08:00:00")]
    got = views.current_title_state(titles(spark)[1])
    assert rows_of(got, "auction_id", "title_id", "title_state") == [(1, 2, None), (3, 6, "ok"), (4, 7, "ok"), (5, 8, "ok")]


def test_fact_holds_every_auction_with_what_belongs_to_it(zoned):
    """Auction 1 has two arbitrations and a revised budget, auction 2 has nothing, auction 3 has no end time."""
    auctions = table(
        zoned,
        "auctions",
        {"id": 1, "vin": "A", "dealer_id": 5, "buyer_dealer_id": 6, "sold": 1, "end_time": at(3, 1, 4), "payment_time": at(3, 9, 12)},
        {"id": 2, "vin": "B", "dealer_id": 7, "sold": 0, "end_time": at(3, 1, 5)},
        {"id": 3, "vin": None, "dealer_id": None},
    )
    status = table(zoned, "auction_status", {"id": 1, "auction_id": 1, "status_name": "unwound", "notes": "why", "time": at(3, 4, 12)})
    title = table(zoned, "title", {"id": 1, "auction_id": 1, "title_state": "bp", "deleted": False, "unwound": False})
    calendar = zoned.sql("SELECT DATE'2026-02-28' AS date, 1D AS work_day_value, 20D AS cumulative_work_days")
    budget = zoned.sql("SELECT * FROM VALUES (2026L, 2L, 100L), (2026L, 2L, 120L) AS t (yr, mo, budget_unit_sales)")
    money = "adj_platform_check_amount adj_platform_credit_amount adj_platform_bought_amount adj_total_amount avoidable_adj_amount"
    arbs = zoned.sql("SELECT * FROM VALUES (1L, 10.50BD), (1L, 3.00BD) AS t (auction_id, goodwill_amount)")
    for name in f"{money} platform_purchased_adj_amount any_valid any_avoidable is_open any_goodwill perc_valid perc_avoidable".split():
        arbs = arbs.selectExpr("*", f"CAST(NULL AS double) AS {name}")
    arbs = arbs.selectExpr("*", "TIMESTAMP_NTZ'2026-03-05 01:00:00' AS arb_open_dt_est", "CAST(NULL AS timestamp_ntz) AS arb_close_dt_est")
    times = "requested assigned delivered picked_up created posted".split()
    transport = zoned.sql("SELECT 2L AS auction_id, 99.00BD AS price_charged_to_customer, 80.00BD AS price_paid, 12.5D AS distance")
    for name in times:
        transport = transport.selectExpr("*", f"CAST(NULL AS timestamp_ntz) AS {name}_dt_est")
    notes, answers = table(zoned, "title_note"), table(zoned, "answers", {"auction_id": 1, "question_id": 78, "yes_no": True})
    fact = views.auction_fact(
        auctions, calendar, budget, views.titles_denorm(auctions, title, notes, answers),
        views.resolutions_denorm(auctions, status), arbs, transport,
    )
    assert fact.columns == views.FACT_COLUMNS
    # 04:00 UTC on March 1 is still February 28 in New York, 05:00 is midnight.
    got = fact.selectExpr(
        "auction_id", "s_dealer_id", "b_dealer_id", "auction_month", "auction_week", "CAST(auction_end_dt_est AS string)",
        "work_day_value", "budget_unit_sales", "title_state", "title_attached", "title_problem_ever", "unwound_notes",
        "CAST(goodwill_amount AS string)", "CAST(current_payment_dt_est AS string)", "distance",
    )
    first = (1, 5, 6, 2, 9, "2026-02-28 23:00:00", 1.0)
    rest = ("bp", 1, 1, "why")
    assert rows_of(got, "*") == sorted(
        [(*first, budget, *rest, amount, "2026-03-09 08:00:00", None) for budget in (100, 120) for amount in ("10.50", "3.00")]
        + [(2, 7, None, 3, 9, "2026-03-01 00:00:00", None, None, None, None, None, None, None, None, 12.5), (3, *[None] * 14)],
        key=str,
    )


def test_bounded_read_gives_rows_of_the_table(spark):
    auctions = table(spark, "auctions", *({"id": i, "vin": f"v{i}"} for i in range(20)))
    got = [tuple(r) for r in views.bounded_column_read(auctions, ["vin"], 7).collect()]
    assert len(got) == len(set(got)) == 7 and set(got) <= {(f"v{i}",) for i in range(20)}
    assert views.bounded_column_read(auctions, ["vin"], 100).count() == 20
