"""Erasing users from the stored tables, on made-up events and profiles."""

import os

from gavel.plans import exports
from gavel.plans.erasure import erase_users, erasure_requests, profile_versions, store_profile_versions
from gavel.sources.schemas import PEOPLE_SCHEMA
from tests.test_exports import START, events, multiset

PEOPLE = [
    ("u1", 5, 1, "{}", ["beta"]), ("u1", 5, 1, "{}", ["a"]), ("u1", 1, 1, "{}", []),  # tied with a record without the label
    ("u2", 5, 1, "{}", None), ("u2", 4, 1, "{}", ["beta"]),  # the label is gone
    ("u3", None, None, None, ["beta", "x"]), ("u3", None, None, None, ["beta", "x"]),
    ("U3", 1, 1, "{}", ["Beta"]), ("u9", 1, 1, "{}", ["beta"]),
]


def test_requesting_users_are_gone_and_counted(spark, scratch):
    people = spark.createDataFrame(PEOPLE, PEOPLE_SCHEMA)
    span = (START - 120_000, START + 5 * 120_000)
    exports.backfill_events(events(spark), f"{scratch}/events", *span)
    # Loaded again, so that the first folder keeps rows that it no longer serves.
    exports.backfill_events(events(spark), f"{scratch}/events", START, START + 120_000)
    store_profile_versions(people, f"{scratch}/people", parts=16)
    before = multiset(exports.events_table(spark, f"{scratch}/events"))
    users = erasure_requests(people)
    assert {r.distinct_id for r in users.collect()} == {"u1", "u3", "u9"}
    got = erase_users(spark, users, f"{scratch}/events", f"{scratch}/people")
    assert sorted(map(tuple, got.collect())) == [("u1", 1, 3), ("u3", 2, 2), ("u9", 0, 1)]
    assert multiset(exports.events_table(spark, f"{scratch}/events")) == [r for r in before if r[2] not in ("u1", "u3", "u9")]
    left = profile_versions(spark, f"{scratch}/people").drop("_part")
    assert multiset(left) == multiset(people.where("distinct_id IN ('u2', 'U3')"))
    counts = {r.interval_start - START: r.rows for r in exports.load_counts(spark, f"{scratch}/events").collect()}
    assert counts == {-120_000: 1, 0: 1, 120_000: 1, 240_000: 0, 360_000: 1, 480_000: 0}
    # No older state that still holds them is left: every folder serves rows of the current one.
    for table in ("events", "people"):
        for folder in os.listdir(f"{scratch}/{table}/data"):
            rows = spark.read.parquet(f"{scratch}/{table}/data/{folder}/rows")
            assert rows.where("distinct_id IN ('u1', 'u3', 'u9')").count() == 0
    again = erase_users(spark, users, f"{scratch}/events", f"{scratch}/people")
    assert {(r.events_removed, r.profiles_removed) for r in again.collect()} == {(0, 0)}
