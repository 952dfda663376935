"""Auction views against their DuckDB statements, on every scale and the odd tables."""

import pytest

from gavel.plans import auctions, reference_sql
from tests.compare import assert_same
from tests.conftest import data_root

VIEWS = {
    "first_unwind_status_id": auctions.first_unwind_status_id_query,
    "unwind_statuses": auctions.unwind_statuses_query,
    "last_live_title_id": auctions.last_live_title_id_query,
    "live_titles": auctions.live_titles_query,
    "title_milestones": auctions.title_milestones_query,
    "house_dealer_auctions": auctions.house_dealer_auctions_query,
    "house_relist_times": auctions.house_relist_times_query,
    "auction_relist": auctions.auction_relist_query,
    "title_attached_answers": auctions.title_attached_answers_query,
    "problem_title_notes": auctions.problem_title_notes_query,
    "problem_titles": auctions.problem_titles_query,
    "auction_work_calendar": auctions.auction_work_calendar_query,
    "auction_monthly_budget": auctions.auction_monthly_budget_query,
    "auction_local_times": auctions.auction_local_times_query,
    "auction_post_sale": auctions.auction_post_sale_query,
    "first_match_lookup": auctions.first_match_lookup_query,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(VIEWS))
def test_view_matches_sql(spark, name, scale):
    base = str(data_root() / scale)
    assert_same(VIEWS[name](spark, base), base, reference_sql(name))
