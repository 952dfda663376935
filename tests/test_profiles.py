"""Current profiles and the keyed merge, on made-up profile versions."""

import pytest
from pyspark.sql import functions as F

from gavel.plans import profiles
from gavel.sources.segments import segments

SCHEMA = "distinct_id string, time bigint, last_seen bigint, properties string, labels array<string>"
ROWS = [
    ("u1", 10, 1, '{"a":1}', ["x"]),
    ("u1", 20, None, None, None),
    ("u1", 20, 5, '{"a":1}', []),
    ("u1", 20, 5, '{"b":1}', []),
    ("u2", None, 9, "{}", []),
    ("u2", 3, None, "{}", None),
    ("U2", 1, 1, "{}", []),
    ("u3", 7, 7, "{}", ["z"]),
    ("u3", 7, 7, "{}", ["z"]),
]


def current(spark, rows):
    return {r["distinct_id"]: tuple(r) for r in profiles.current_profiles(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_rank_by_time_then_last_seen_then_properties(spark):
    got = current(spark, ROWS)
    assert got["u1"] == ("u1", 20, 5, '{"b":1}', [])
    assert got["u2"] == ("u2", 3, None, "{}", None)
    assert got["U2"][1] == 1
    assert got["u3"] == ("u3", 7, 7, "{}", ["z"])
    assert len(got) == 4


def test_merge_in_any_grouping_is_the_same(spark, scratch):
    batches = [ROWS[:3], ROWS[3:6], ROWS[6:]]
    for b in batches:
        profiles.merge_profiles(spark, f"{scratch}/step", spark.createDataFrame(b, SCHEMA))
    profiles.merge_profiles(spark, f"{scratch}/step", spark.createDataFrame(batches[1], SCHEMA))
    stepwise = {r["distinct_id"]: tuple(r) for r in profiles.profiles_table(spark, f"{scratch}/step").collect()}
    assert stepwise == current(spark, ROWS)
    profiles.merge_profiles(spark, f"{scratch}/once", spark.createDataFrame(ROWS, SCHEMA))
    once = {r["distinct_id"]: tuple(r) for r in profiles.profiles_table(spark, f"{scratch}/once").collect()}
    assert once == stepwise


def test_a_failed_merge_leaves_the_previous_table(spark, scratch):
    profiles.merge_profiles(spark, f"{scratch}/t", spark.createDataFrame(ROWS, SCHEMA))
    failing = spark.createDataFrame(ROWS, SCHEMA).withColumn("properties", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        profiles.merge_profiles(spark, f"{scratch}/t", failing)
    assert {r["distinct_id"]: tuple(r) for r in profiles.profiles_table(spark, f"{scratch}/t").collect()} == current(spark, ROWS)
    assert profiles.merge_profiles(spark, f"{scratch}/t", spark.createDataFrame([("u9", 1, 1, "{}", [])], SCHEMA)).count() == 5


def test_batches_in_time_order_update_stored_users(spark, scratch):
    people = spark.createDataFrame(ROWS, SCHEMA)
    table = profiles.upsert_span(spark, people, f"{scratch}/t", 0, 20, batch_ms=5)
    assert {r["distinct_id"]: r["time"] for r in table.collect()} == {"u1": 10, "u2": 3, "U2": 1, "u3": 7}


def test_a_merge_rewrites_only_the_parts_of_its_users(spark, scratch):
    profiles.merge_profiles(spark, scratch, spark.createDataFrame(ROWS, SCHEMA), parts=16)
    before = set(segments(spark, scratch))
    table = profiles.merge_profiles(spark, scratch, spark.createDataFrame([("u3", 9, 1, "{}", [])], SCHEMA), parts=16)
    new = set(segments(spark, scratch)) - before
    assert sum(s.hi - s.lo for s in new if s.folder not in {b.folder for b in before}) == 1
    assert {r["distinct_id"]: r["time"] for r in table.collect()} == {"u1": 20, "u2": 3, "U2": 1, "u3": 9}
    assert profiles.merge_profiles(spark, scratch, spark.createDataFrame([], SCHEMA), parts=16).count() == 4
