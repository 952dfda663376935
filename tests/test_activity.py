"""Reports on events and profiles, on made-up rows and against plain-Python versions of their rules."""

from gavel.plans import activity
from gavel.sources.schemas import EVENT_SCHEMA, PEOPLE_SCHEMA


def events_of(spark, *rows):
    return spark.createDataFrame(list(rows), EVENT_SCHEMA)


def test_repeated_deliveries_count_once_and_a_second_run_drops_nothing(spark):
    events = events_of(
        spark,
        ("i", "e", "u", 1, 9, "b"), ("i", "e", "u", 1, 5, "z"), ("i", "e", "u", 1, 5, "a"), ("i", "e", "U", 1, 5, "a"),
        (None, "e", "u", 1, 5, "a"), (None, "e", "u", 1, 5, "a"),
    )
    once = activity.events_deduplicated(events)
    found = sorted(map(tuple, once.collect()), key=str)
    assert found == sorted([
        ("i", "e", "u", 1, 5, "a", 3), ("i", "e", "U", 1, 5, "a", 1),
        (None, "e", "u", 1, 5, "a", 1), (None, "e", "u", 1, 5, "a", 1),
    ], key=str)
    assert activity.events_deduplicated(once.drop("deliveries")).count() == 4


def test_engagement_per_auction(spark):
    auctions = spark.createDataFrame([(1, "sold", 1), (2, "live", None)], "id long, status string, sold long")
    bid = lambda i, user, text: (i, "bid_placed", user, 1, 1, text)
    events = events_of(
        spark,
        bid("a", "u", '{"auction_id":1,"amount":5}'), bid("a", "u", '{"auction_id":1,"amount":5}'),
        bid("b", "u", '{"auction_id":1,"amount":7.5}'), bid("c", "v", '{"auction_id":1}'), bid("d", "v", '{"auction_id":"1"}'),
        bid("e", "v", "not json"), ("f", "auction_viewed", "w", 1, 1, '{"auction_id":1,"amount":99}'),
        ("g", "search", "w", 1, 1, '{"auction_id":2}'),
    )
    found = activity.auction_engagement(auctions, events).orderBy("auction_id")
    assert [tuple(r) for r in found.collect()] == [(1, "sold", 1, 1, 2, 3, 7.5), (2, "live", None, 0, 0, 0, None)]


def test_profile_as_of_the_event_in_any_slice(spark):
    people = [("u", t, s, f"p{t}-{s}", None) for t in (3, 10, 11, 40) for s in (None, 1)] + [("u", None, 5, "x", []), ("v", 7, 1, "v", ["l"])]
    people += people[:2]
    events = [(None, "e", user, t, 0, None) for user in "uvw" for t in (1, 3, 9, 10, 25, 39, 40, 90)]
    found = activity.events_with_profile(events_of(spark, *events, events[0]), spark.createDataFrame(people, PEOPLE_SCHEMA), slice_ms=10)
    expected = []
    for event in [*events, events[0]]:
        fits = [p for p in people if p[0] == event[2] and p[1] is not None and p[1] <= event[3]]
        best = max(fits, key=lambda p: (p[1], p[2] or -1), default=(None,) * 5)
        expected.append((*event, best[1], best[3], best[4]))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_profile_changes_compare_parsed_values(spark):
    people = [
        ("u", 1, 1, '{"a":1,"b":{"x":1,"y":[1,2]},"c":null}', None),
        ("u", 2, 1, '{"a":1, "b":{"y":[1,2], "x":1},"c":null,"d":"q","n":100,"m":[1.5,"1.0"]}', None),
        ("u", 120_001, 1, '{"b": {"y": [2,1], "x": 1}, "d": "q", "c": 0, "e": null, "n": 1e2, "m": [15e-1, "1"]}', None),
        ("u", 120_002, 1, "[1]", None), ("u", 130_000, None, "broken", None), ("u", None, 1, "{}", None), ("v", 1, 1, '{"a":1}', None),
    ]
    found = activity.profile_changes(spark.createDataFrame(people, PEOPLE_SCHEMA))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        (120_000, "a", "removed", "1", None),
        (120_000, "b", "changed", '{"x":1,"y":[1,2]}', '{"x":1,"y":[2,1]}'),
        (120_000, "c", "changed", "null", "0"),
        (120_000, "e", "added", None, "null"),
        (120_000, "m", "changed", '[1.5,"1.0"]', '[1.5,"1"]'),
    ]
