"""The after-sale reports on small tables written out here, each row there for a reason."""

import datetime as dt

from gavel.plans import aftersale
from tests.test_auction_cases import at, rows_of, table, zoned

SPANS = "n long, start timestamp_ntz, end timestamp_ntz"


def test_open_items_are_counted_at_the_end_of_each_day(spark):
    day = lambda d: dt.date(2026, 3, d)
    when = lambda d, hour=12: dt.datetime(2026, 3, d, hour)
    days = spark.createDataFrame([(day(5), 1.0), (day(6), 0.5), (day(9), 1.0)], "date date, work_day_value double")
    work = [
        (1, when(1), when(6)),  # began before the first day
        (2, when(5), when(5, 23)),  # opened and closed within a day
        (3, when(6, 0), when(7, 0)),  # still open when the 6th ends at midnight
        (4, when(7), None),  # opened between two days of the calendar
        (5, None, when(9)),
        (6, when(6), when(1)),  # closed before it was opened
        (7, when(10), None),
    ]
    items = {"work": spark.createDataFrame(work, SPANS), "none": spark.createDataFrame([], SPANS)}
    found = aftersale.open_per_day(days, items)
    assert rows_of(found, *found.columns) == [(day(5), 1.0, 1, 0), (day(6), 0.5, 1, 0), (day(9), 1.0, 1, 0)]


def statuses(spark, *rows):
    named = [{"id": i, "auction_id": a, "status_name": "at_platform_unwound", "time": t} for i, (a, t) in enumerate(rows)]
    return table(spark, "auction_status", *named)


def test_triangle_runs_to_the_last_unwind_for_every_month_of_sale(zoned):
    auctions = table(
        zoned, "auctions",
        {"id": 1, "sold": 1, "end_time": at(2, 1, 3)},  # still January in New York
        {"id": 2, "sold": 1, "end_time": at(1, 9, 15)}, {"id": 3, "sold": 1, "end_time": at(3, 9, 15)},
        {"id": 4, "sold": 1, "end_time": at(5, 9, 15)}, {"id": 5, "sold": 0, "end_time": at(1, 9, 15)}, {"id": 6, "sold": 1},
    )
    # Auction 3 was unwound before its sale, 5 was never sold; a later unwind of 1 does not count.
    unwinds = statuses(zoned, (1, at(3, 2, 9)), (1, at(2, 2, 9)), (3, at(2, 20, 9)), (5, at(9, 1, 9)), (6, at(9, 1, 9)), (2, None))
    found = aftersale.unwind_triangle(auctions, unwinds)
    month = lambda m: dt.date(2026, m, 1)
    assert rows_of(found, *found.columns) == [
        (month(1), 0, 2, 0, 0, 0.0), (month(1), 1, 2, 0, 0, 0.0), (month(1), 2, 2, 1, 1, 0.5), (month(3), 0, 1, 1, 1, 1.0), (month(5), 0, 1, 0, 0, 0.0),
    ]
    none = aftersale.unwind_triangle(auctions, statuses(zoned))
    assert rows_of(none, "sale_month", "month_no", "unwound_auctions") == [(month(m), 0, 0) for m in (1, 3, 5)]


def test_recovery_is_the_next_house_auction_after_the_unwind(zoned):
    house = lambda i, vin, end, sold=None: {"id": i, "vin": vin, "dealer_id": 4308, "end_time": end, "sold": sold}
    auctions = table(
        zoned, "auctions",
        {"id": 1, "vin": "A"}, house(2, "A", at(3, 1, 9)), house(3, "A", at(3, 2, 9), 0), house(4, "A", at(3, 2, 9), 1),
        house(5, "A", at(3, 9, 9)), {"id": 6, "vin": "A", "dealer_id": 1, "end_time": at(3, 1, 12)},
        house(7, "a", at(3, 1, 12)), {"id": 8}, house(9, None, at(4, 1, 9)), {"id": 10, "vin": "B"}, {"id": 11, "vin": "A"},
    )
    unwinds = statuses(
        zoned,
        (1, at(3, 1, 9)),  # ends at the same instant do not count; of two later ones the lowest id does
        (3, at(3, 2, 8)),  # not its own relist
        (5, at(3, 8, 9)), (8, at(3, 1, 9)), (10, at(3, 1, 9)), (11, None),
    )
    found = aftersale.unwind_recovery(auctions, unwinds)
    assert rows_of(found, "auction_id", "relist_auction_id", "relist_sold", "wait_hours") == sorted(
        [(1, 3, 0, 24.0), (3, 4, 1, 1.0), (5, None, None, None), (8, None, None, None), (10, None, None, None), (11, None, None, None)], key=str
    )
