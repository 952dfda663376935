"""Accounting record cleaning: SQL statements, a plain-Python rebuild of the
cleaning rules, and edge cases built here."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from gavel.functions.iso import iso_date, iso_utc_datetime, is_iso
from gavel.functions.records import clean_value
from gavel.functions.text import scrub_text
from gavel.plans import accounting
from tests.compare import assert_same
from tests.conftest import data_root

SQL_JOBS = {
    "text_scrub": accounting.text_scrub_query,
    "invoice_dates": accounting.invoice_dates_query,
    "invoice_utc_datetimes": accounting.invoice_utc_datetimes_query,
    "invoice_utc_datetimes_legacy": accounting.invoice_utc_datetimes_legacy_query,
    "invoice_quarantine": accounting.invoice_quarantine_query,
}


def py_scrub(s):
    if s is None:
        return None
    return re.sub(r"\r\n|\r|\n", " ", re.sub(r"[^\x00-\x7F]+", " ", s))


def py_clean(v):
    if isinstance(v, str):
        return py_scrub(v)
    if isinstance(v, dict):
        return json.dumps({k: py_clean(x) for k, x in v.items()})
    if isinstance(v, list):
        return [py_clean(x) for x in v]
    return v


def parsed(text):
    return None if text is None else json.loads(text)


def test_objects_and_lists_match_plain_python(spark):
    base = str(data_root() / "odd")
    # A scan and a select keep the file's row order, so rows pair up by position.
    raw = spark.read.parquet(f"{base}/invoices.parquet").collect()
    objects = accounting.object_to_clean_json_query(spark, base).collect()
    lists = accounting.array_clean_query(spark, base).collect()
    assert len(objects) == len(lists) == len(raw)
    for src, row in zip(raw, objects):
        assert src["id"] == row["id"]
        for field, out in (("customer_ref", row["customer_ref_json"]), ("meta", row["meta_json"])):
            value = src[field]
            expected = None if value is None else {k: py_scrub(x) for k, x in value.asDict().items()}
            assert parsed(out) == expected
            assert out is None or out.isascii()
    for src, row in zip(raw, lists):
        assert src["id"] == row["id"]
        if src["lines"] is None:
            assert row["lines_json"] is None
        else:
            assert [parsed(x) for x in row["lines_json"]] == [
                {k: py_clean(x) for k, x in e.asDict().items()} for e in src["lines"]
            ]
        assert row["tags_clean"] == (None if src["tags"] is None else [py_scrub(t) for t in src["tags"]])


def test_invoice_clean_is_consistent_with_parts(spark):
    base = str(data_root() / "odd")
    clean = accounting.invoice_clean_query(spark, base)
    assert clean.columns == [
        "id", "doc_number", "txn_date", "due_date", "updated_at", "customer_memo", "customer_ref", "meta",
        "lines", "total_amt", "balance", "currency", "tags", "is_valid",
    ]
    bad_ids = {r["id"] for r in accounting.invoice_quarantine_query(spark, base).collect()}
    invalid = {r["id"] for r in clean.filter(~F.col("is_valid")).collect()}
    assert invalid == bad_ids
    assert clean.count() == spark.read.parquet(f"{base}/invoices.parquet").count()


def test_edge_cases(spark):
    # Made-up memo and date texts covering each branch of the rules.
    rows = [
        ("caféé😀x", "2018-12-10T23:30:00-08:00"),
        ("a\r\nb\n\nc\td", "20181210T233000Z"),
        (None, "2018-12-10T23:30:00+05:30"),
        ("plain", "2018-12-10T23:30:00.123456789"),
        ("x", ""),
        ("y", "not a date"),
        ("z", "2018-02-30"),
        ("w", None),
    ]
    df = spark.createDataFrame(rows, "memo string, t string")
    out = df.select(
        scrub_text(F.col("memo")).alias("clean"),
        is_iso(F.col("t")).alias("ok"),
        iso_date(F.col("t")).alias("d"),
        iso_utc_datetime(F.col("t")).alias("utc"),
        iso_utc_datetime(F.col("t"), legacy_offset_sign=True).alias("legacy"),
    ).collect()
    assert [r["clean"] for r in out[:4]] == ["caf x", "a b  c\td", None, "plain"]
    assert [r["ok"] for r in out] == [True, True, True, True, False, False, False, None]
    assert out[0]["d"] == dt.date(2018, 12, 10)
    assert out[0]["utc"] == dt.datetime(2018, 12, 11, 7, 30)
    assert out[0]["legacy"] == dt.datetime(2018, 12, 10, 15, 30)
    assert out[1]["utc"] == dt.datetime(2018, 12, 10, 23, 30)
    assert out[2]["utc"] == dt.datetime(2018, 12, 10, 18, 0)
    assert out[3]["utc"] == dt.datetime(2018, 12, 10, 23, 30, 0, 123456)
    assert all(r["d"] is None and r["utc"] is None for r in out[4:])


def test_scrub_is_idempotent_and_ascii(spark):
    base = str(data_root() / "odd")
    df = accounting.text_scrub_query(spark, base)
    again = df.select("memo_clean", scrub_text(F.col("memo_clean")).alias("twice")).collect()
    for r in again:
        assert r["memo_clean"] == r["twice"]
        assert r["memo_clean"] is None or (r["memo_clean"].isascii() and "\n" not in r["memo_clean"])


def test_nested_object_becomes_json_string(spark):
    df = spark.createDataFrame([({"k": "é", "n": None},)], "o struct<k:string,n:string>")
    nested = df.select(F.struct(F.col("o").alias("inner"), F.lit(1).alias("b")).alias("outer"))
    out = nested.select(clean_value(F.col("outer"), nested.schema["outer"].dataType).alias("j")).first()["j"]
    assert json.loads(out) == {"inner": json.dumps({"k": " ", "n": None}), "b": 1} or json.loads(
        json.loads(out)["inner"]
    ) == {"k": " ", "n": None}


def test_entity_load_writes_every_valid_row(spark, scratch):
    base = str(data_root() / "odd")
    invoices = spark.read.parquet(f"{base}/invoices.parquet")
    counts = accounting.load_entities(invoices, f"{scratch}/t", f"{scratch}/q")
    valid = accounting.invoice_clean(invoices).filter("is_valid").count()
    assert counts["loaded"] == valid
    table = spark.read.parquet(f"{scratch}/t")
    assert table.count() == valid
    assert table.columns[-1] == "ingest_date"
    assert spark.read.parquet(f"{scratch}/q").count() == accounting.invoice_quarantine(invoices).count()
    again = accounting.load_entities(invoices, f"{scratch}/t", f"{scratch}/q")
    assert again["loaded"] == valid
    assert spark.read.parquet(f"{scratch}/t").count() == 2 * valid
    one = invoices.filter(F.col("id") == invoices.first()["id"]).limit(1)
    assert accounting.load_entities(one, f"{scratch}/single", f"{scratch}/sq")["loaded"] in (0, 1)
