"""Landed event lines: sound ones are loaded, broken ones set aside with their reason."""

import json

from gavel.plans.landing import judge_lines, load_landed_events, load_open_events

# Made up for the test, some of them broken on purpose.
SOUND = {"insert_id": None, "event": "bid", "distinct_id": "u1", "time": 5, "processing_time": 6, "properties": '{"a": "é\\n"}'}
LINES = {
    json.dumps(SOUND): None,
    json.dumps(SOUND | {"more": [1, {"b": 2}]}): None,
    json.dumps({k: v for k, v in SOUND.items() if k != "event"}): "missing",
    json.dumps(SOUND | {"distinct_id": None}): "missing",
    "{}": "missing",
    json.dumps(SOUND | {"time": "soon"}): "mistyped",
    json.dumps(SOUND | {"time": "soon", "event": None}): "mistyped",
    json.dumps(SOUND)[:-1]: "malformed",
    "no json": "malformed",
    "": "malformed",
    "17": "malformed",
}


def test_every_line_is_judged(spark):
    lines = spark.createDataFrame([(x,) for x in LINES], "value string")
    rows = judge_lines(lines).collect()
    assert len(rows) == len(LINES)
    assert {r.line: r.reason for r in rows if r.reason} == {x: why for x, why in LINES.items() if why}
    for r in rows:
        fields = r.asDict()
        del fields["reason"], fields["line"]
        assert fields == (dict.fromkeys(SOUND) if r.reason else SOUND)


def test_a_repeated_load_replaces_what_it_set_aside(spark, tmp_path):
    landing, table, aside = (str(tmp_path / x) for x in ("landing", "events", "aside"))
    spark.createDataFrame([(x,) for x in LINES], "value string").write.text(landing)
    assert load_landed_events(spark, landing, table, aside, "a") == {"loaded": 2, "quarantined": 9}
    load_landed_events(spark, landing, table, aside, "a")
    assert spark.read.parquet(aside).count() == 9
    assert spark.read.parquet(table).count() == 2
    load_landed_events(spark, landing, table, aside)
    assert spark.read.parquet(aside).count() == 18
    assert spark.read.parquet(table).count() == 4


def test_unknown_fields_survive_the_load_and_can_be_queried(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "events")
    fields = {k: v for k, v in SOUND.items() if k != "properties"}
    extras = [{}, {"a": 1, "b": None}, {"c": {"d": [1.5, "é", None]}, "a": "x"}, {"new one": 12345678901234567890}]
    for part in (extras[:2], extras[2:]):
        lines = [(json.dumps(fields | extra),) for extra in part]
        spark.createDataFrame(lines, "value string").write.mode("append").text(landing)
    assert load_open_events(spark, landing, table) == 4
    rows = spark.read.parquet(table)
    assert rows.columns == [*fields, "extra"]
    found = rows.selectExpr("*", "to_json(extra) AS text").drop("extra").collect()
    assert all({k: r[k] for k in fields} == fields for r in found)
    assert sorted(json.dumps(json.loads(r.text), sort_keys=True) for r in found) == sorted(json.dumps(e, sort_keys=True) for e in extras)
    assert rows.where("try_variant_get(extra, '$.a', 'int') = 1").count() == 1
