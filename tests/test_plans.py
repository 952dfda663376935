"""Physical plans: filters reach the scan, no Python evaluation, no
Cartesian products, top-1-per-key limited before the shuffle, and the
calendars broadcast."""

import pytest

from gavel.plans import accounting, auctions, exports, monitoring, profiles
from tests.conftest import data_root


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def base():
    return str(data_root() / "sf0.01")


JOBS = {
    "auction_fact": auctions.auction_fact_query,
    "titles_denorm": auctions.titles_query,
    "resolutions_denorm": auctions.resolutions_query,
    "invoice_clean": accounting.invoice_clean_query,
    "profiles_in_interval": exports.profiles_in_interval_query,
    "error_burst_alert": monitoring.error_burst_alert_query,
    "event_lateness_quantiles": monitoring.event_lateness_quantiles_query,
    "people_current_profiles": profiles.people_current_profiles_query,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_cartesian(spark, name):
    text = plan(JOBS[name](spark, base()))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, (name, bad)


def test_interval_filter_reaches_parquet(spark):
    df = exports.profiles_in_interval_query(spark, base())
    text = plan(df)
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time,1793383200000), LessThan(time,1793383320000)]" in text


def test_top_per_key_is_limited_before_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(auctions.first_unwind_per_auction_query(spark, base()))
        assert text.count("WindowGroupLimit") == 2
        assert "Partial" in text
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_calendars_are_broadcast(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(auctions.auction_work_calendar_query(spark, base()))
        assert "BroadcastHashJoin" in text
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_column_pruning(spark):
    text = plan(auctions.house_relist_times_query(spark, base()))
    assert "ReadSchema: struct<vin:string,dealer_id:bigint,end_time:timestamp>" in text
