"""The incremental refresh of the fact against full rebuilds, and the published views."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gavel.plans import auctions as views
from gavel.plans.refresh import published_fact, refresh_fact
from gavel.sources import segments as seg
from gavel.sources.files import read_published
from gavel.sources.tables import Tables
from tests.conftest import data_root

INPUTS = [
    "auctions", "working_day_counts", "kpi_monthly_values", "title", "title_note",
    "condition_report_answers", "auction_status", "arbs", "transportation",
]


def full(t):
    titles = views.titles_denorm(t["auctions"], t["title"], t["title_note"], t["condition_report_answers"])
    resolutions = views.resolutions_denorm(t["auctions"], t["auction_status"])
    return views.auction_fact(
        t["auctions"], t["working_day_counts"], t["kpi_monthly_values"], titles, resolutions, t["arbs"], t["transportation"]
    )


def by_auction(fact):
    found = defaultdict(Counter)
    for row in fact.collect():
        found[row["auction_id"]][repr(tuple(row))] += 1
    return found


@pytest.fixture(scope="module")
def tables(spark):
    source = Tables(spark, str(data_root() / "odd"))
    return {name: source[name].cache() for name in INPUTS}


def test_refreshes_equal_full_rebuilds_and_report_every_change(spark, tables, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("fact"))
    keep = F.pmod(F.col("id"), F.lit(17)) != 3
    earlier = tables | {
        "auctions": tables["auctions"].where(keep),
        "auction_status": tables["auction_status"].where(keep),
        "title_note": tables["title_note"].where(F.pmod(F.col("title_id"), F.lit(13)) != 5),
        "arbs": tables["arbs"].where(F.pmod(F.col("auction_id"), F.lit(29)) != 7),
        "kpi_monthly_values": tables["kpi_monthly_values"].where("mo <> 3"),
    }
    later = tables | {"auctions": tables["auctions"].where(F.pmod(F.col("id"), F.lit(31)) != 4)}
    before = {}
    for state in (earlier, tables, later):
        reported = {r.auction_id: (r.change, r.fact_rows) for r in refresh_fact(spark, state, path, ids_per_part=100).collect()}
        now = by_auction(full(state))
        assert by_auction(published_fact(spark, path)) == now
        want = {}
        for i in before.keys() | now.keys():
            if before.get(i) != now.get(i):
                change = "added" if i not in before else "changed" if i in now else "removed"
                want[i] = (change, sum(now.get(i, Counter()).values()))
        assert want and reported == want
        assert refresh_fact(spark, state, path, ids_per_part=100).collect() == []
        before = now


def test_unchanged_parts_keep_their_folder(spark, tables, scratch, monkeypatch):
    refresh_fact(spark, tables, scratch, ids_per_part=200)
    before = seg.segments(spark, scratch)
    one = tables["auctions"].agg(F.min("id")).first()[0]
    changed = tables | {"auctions": tables["auctions"].withColumn("status", F.when(F.col("id") == one, "new").otherwise(F.col("status")))}
    with monkeypatch.context() as patch:
        patch.setattr(seg.Load, "commit", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh_fact(spark, changed, scratch, ids_per_part=200)
    assert seg.segments(spark, scratch) == before
    assert [tuple(r) for r in refresh_fact(spark, changed, scratch, ids_per_part=200).select("auction_id", "change").collect()] == [(one, "changed")]
    new = [s for s in seg.segments(spark, scratch) if s.folder != before[0].folder]
    assert [s.hi - s.lo for s in new] == [1] and len(before) == 1 < before[0].hi - before[0].lo


def test_a_repeated_full_refresh_replaces_its_tables(spark, scratch):
    base = str(data_root() / "odd")
    for _ in range(2):
        counts = {r.table_name: r.rows for r in views.denorm_refresh(spark, base, scratch).collect()}
    assert counts == {
        "titles": views.titles_query(spark, base).count(),
        "resolutions": views.resolutions_query(spark, base).count(),
        "auction_fact": views.auction_fact_query(spark, base).count(),
    }
    assert read_published(spark, f"{scratch}/auction_fact").count() == counts["auction_fact"]
