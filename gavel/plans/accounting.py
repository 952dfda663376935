"""Accounting records: cleaning by declared schema and loading into a
day-partitioned table.

The whole job is one scan and one ``select`` (no shuffle): records are
cleaned on the executors, valid ones appended to the target table under the
ingest day, and records whose declared date text is not ISO-8601 are written
to a quarantine table instead of failing the load or being dropped.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions.iso import iso_date, iso_utc_datetime
from gavel.functions.records import clean_records, clean_value, invalid_date_fields
from gavel.functions.text import scrub_text
from gavel.operators.denorm import top_per_key
from gavel.session import run_dir
from gavel.sources.files import append_table, replace_partitions
from gavel.sources.tables import Tables

log = logging.getLogger("gavel")

# Declared date fields of an invoice: the date as written, or a UTC datetime.
INVOICE_DATE_FIELDS = {"txn_date": "date", "due_date": "date", "updated_at": "datetime"}
DEFAULT_INGEST_DATE = dt.date(2026, 11, 4)


def invoice_clean(invoices: DataFrame, legacy_offset_sign: bool = False) -> DataFrame:
    """Every record cleaned by its schema, with ``is_valid`` (repeats kept)."""
    return clean_records(invoices, INVOICE_DATE_FIELDS, legacy_offset_sign)


def invoice_quarantine(invoices: DataFrame) -> DataFrame:
    """One row per record and declared date field holding non-ISO text."""
    return invalid_date_fields(invoices, "id", INVOICE_DATE_FIELDS)


def text_scrub(invoices: DataFrame) -> DataFrame:
    return invoices.select("id", "customer_memo", scrub_text(F.col("customer_memo")).alias("memo_clean"))


def invoice_dates(invoices: DataFrame) -> DataFrame:
    return invoices.select(
        "id",
        F.col("txn_date").alias("txn_date_text"),
        F.col("due_date").alias("due_date_text"),
        iso_date(F.col("txn_date")).alias("txn_date"),
        iso_date(F.col("due_date")).alias("due_date"),
    )


def invoice_utc_datetimes(invoices: DataFrame, legacy_offset_sign: bool = False) -> DataFrame:
    return invoices.select(
        "id", "updated_at", iso_utc_datetime(F.col("updated_at"), legacy_offset_sign).alias("updated_utc")
    )


def object_to_clean_json(invoices: DataFrame) -> DataFrame:
    schema = invoices.schema
    return invoices.select(
        "id",
        clean_value(F.col("customer_ref"), schema["customer_ref"].dataType).alias("customer_ref_json"),
        clean_value(F.col("meta"), schema["meta"].dataType).alias("meta_json"),
    )


def array_clean(invoices: DataFrame) -> DataFrame:
    schema = invoices.schema
    return invoices.select(
        "id",
        clean_value(F.col("lines"), schema["lines"].dataType).alias("lines_json"),
        clean_value(F.col("tags"), schema["tags"].dataType).alias("tags_clean"),
    )


def open_receivables(invoices: DataFrame, as_of: dt.date = DEFAULT_INGEST_DATE) -> DataFrame:
    """Open and overdue balance per customer and currency, each record counted in its latest version.

    A record whose latest version is settled is not open, whatever older
    versions say. A record without a due date is never overdue.
    """
    versions = invoices.select(
        "id", "balance", "currency", F.col("customer_ref.value").alias("customer_id"),
        iso_date(F.col("due_date")).alias("due"), iso_utc_datetime(F.col("updated_at")).alias("updated"),
    )
    order = [F.col("updated").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in ("balance", "due", "customer_id", "currency")]]
    overdue = F.when(F.col("due") < F.lit(as_of), F.col("balance")).otherwise(0.0)
    return top_per_key(versions, "id", order).where("balance > 0").groupBy("customer_id", "currency").agg(
        F.count("*").alias("open_records"),
        F.sum("balance").alias("open_balance"),
        F.sum(overdue).alias("overdue_balance"),
        F.min("due").alias("oldest_due_date"),
    )


def load_entities(
    records: DataFrame,
    table_path: str,
    quarantine_path: str,
    ingest_date: dt.date = DEFAULT_INGEST_DATE,
    date_fields: dict[str, str] = INVOICE_DATE_FIELDS,
    key: str = "id",
    load_id: str | None = None,
) -> dict[str, int]:
    """Cleans ``records`` and appends the valid ones to ``table_path``.

    The table is created if absent, partitioned by ``ingest_date``, and keeps
    its schema afterwards. Every valid row is written (no batching limit, no
    skipped first row); a failed write fails the job. Invalid records go to
    ``quarantine_path`` as (key, field, value, ingest_date, load_id) rows. Returns
    the row counts, which are also logged (zero included).

    The valid rows are appended last. So a load that failed has loaded nothing,
    and trying it again under the same ``load_id`` replaces what it set aside.
    """
    cleaned = clean_records(records, date_fields)
    valid = cleaned.filter(F.col("is_valid")).drop("is_valid").withColumn("ingest_date", F.lit(ingest_date))
    bad = invalid_date_fields(records, key, date_fields).withColumns(
        {"ingest_date": F.lit(ingest_date), "load_id": F.lit(load_id or f"load-{uuid.uuid4().hex}")}
    )
    quarantined = replace_partitions(bad, quarantine_path, ["ingest_date", "load_id"], label="entity_quarantine")
    loaded = append_table(valid, table_path, ["ingest_date"], label="entity_load")
    log.info("entity_load: %d rows loaded, %d date fields quarantined", loaded, quarantined)
    return {"loaded": loaded, "quarantined": quarantined}


# --------------------------------------------------------------------------
# Jobs over a directory of tables: (spark, base_dir) -> DataFrame
# --------------------------------------------------------------------------


def invoice_clean_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_clean(Tables(spark, base_dir)["invoices"])


def invoice_quarantine_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_quarantine(Tables(spark, base_dir)["invoices"])


def text_scrub_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_scrub(Tables(spark, base_dir)["invoices"])


def invoice_dates_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_dates(Tables(spark, base_dir)["invoices"])


def invoice_utc_datetimes_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_utc_datetimes(Tables(spark, base_dir)["invoices"])


def invoice_utc_datetimes_legacy_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_utc_datetimes(Tables(spark, base_dir)["invoices"], legacy_offset_sign=True)


def object_to_clean_json_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return object_to_clean_json(Tables(spark, base_dir)["invoices"])


def array_clean_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return array_clean(Tables(spark, base_dir)["invoices"])


def open_receivables_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return open_receivables(Tables(spark, base_dir)["invoices"])


def entity_load_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads the invoices into a fresh day-partitioned table and returns its rows."""
    root = run_dir(spark, "entity_load")
    load_entities(Tables(spark, base_dir)["invoices"], f"{root}/invoices", f"{root}/invoices_quarantine")
    return spark.read.parquet(f"{root}/invoices")

