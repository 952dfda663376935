"""Loading landed event lines that may be broken.

A feed's landed files hold one JSON object a line. Sound lines go to the event
table; every other line is set aside as it was received, with the reason, so
that it can be mended and landed again. No line can stop the load.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from gavel.sources.files import append_table, replace_partitions
from gavel.sources.schemas import EVENT_SCHEMA

log = logging.getLogger("gavel")

REQUIRED_EVENT_FIELDS = ("event", "distinct_id", "time", "processing_time", "properties")

MALFORMED, MISTYPED, MISSING = "malformed", "mistyped", "missing"
_BROKEN = "_broken"


def _parsed(line: Column, schema: StructType) -> Column:
    """The line under ``schema``; the field ``_broken`` is set if the line does not fit it."""
    full = StructType([*schema.fields, StructField(_BROKEN, StringType())])
    return F.from_json(line, full, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BROKEN})


def judge_lines(lines: DataFrame, schema: StructType = EVENT_SCHEMA, required: tuple[str, ...] = REQUIRED_EVENT_FIELDS) -> DataFrame:
    """The declared columns of every line, then ``reason`` and ``line``.

    ``lines`` holds the text of one landed line in ``value``. For a sound line
    reason and line are null. Otherwise the declared columns are null, line is
    the text as received, and reason is the first of these that holds:
    ``malformed`` (not a JSON object), ``mistyped`` (a value does not fit its
    declared type), ``missing`` (a required field is absent or null).
    """
    as_text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    value = F.col("value")
    rows = lines.select("value", _parsed(value, schema).alias("row"))
    # Any JSON value can be read as text, so a line that is broken even then is no JSON object.
    broken = F.col("row").isNull() | F.col(f"row.{_BROKEN}").isNotNull()
    as_object = _parsed(value, as_text)
    malformed = as_object.isNull() | as_object[_BROKEN].isNotNull()
    lacking = F.lit(False)
    for name in required:
        lacking = lacking | F.col(f"row.{name}").isNull()
    reason = F.when(broken, F.when(malformed, MALFORMED).otherwise(MISTYPED)).when(lacking, MISSING)
    rows = rows.withColumn("reason", reason)
    sound = F.col("reason").isNull()
    return rows.select(
        *[F.when(sound, F.col(f"row.{f.name}")).alias(f.name) for f in schema.fields],
        "reason",
        F.when(~sound, value).alias("line"),
    )


OPEN_SCHEMA = StructType([*[f for f in EVENT_SCHEMA.fields if f.name != "properties"], StructField("extra", VariantType())])


def with_open_fields(lines: DataFrame, schema: StructType = OPEN_SCHEMA) -> DataFrame:
    """The declared columns of every line, and in ``extra`` all fields that the schema does not know.

    ``lines`` holds the text of one landed line in ``value``. Values of unknown
    fields keep their type and their nulls, nested ones as well, and can be
    queried at once, as in ``extra:new_field::int``. A line that is no JSON
    object or does not fit the declared types stops the load.
    """
    declared = StructType([f for f in schema.fields if f.name != "extra"])
    row = F.from_json("value", declared, {"mode": "FAILFAST"})
    fields = F.variant_get(F.parse_json("value"), "$", "map<string,variant>")
    unknown = F.map_filter(fields, lambda name, _: ~name.isin(declared.fieldNames()))
    rows = lines.select(row.alias("row"), F.to_variant_object(unknown).alias("extra"))
    return rows.select("row.*", "extra")


def load_open_events(spark: SparkSession, landing_dir: str, table_path: str) -> int:
    """Appends the landed lines to the event table, whose columns stay the same whatever fields the lines hold."""
    rows = with_open_fields(spark.read.text(landing_dir))
    return append_table(rows, table_path, label="open_events_load", schema=OPEN_SCHEMA)


def load_landed_events(
    spark: SparkSession, landing_dir: str, table_path: str, quarantine_path: str, load_id: str | None = None
) -> dict[str, int]:
    """Appends the sound lines of ``landing_dir`` to the event table and sets the others aside.

    The quarantine holds (reason, line). Both tables are partitioned by
    ``load_id``, so repeating a load under the same one replaces what it loaded
    and set aside. The sound rows are written last: a load that failed has
    loaded nothing. Returns both row counts, which are also logged (zero included).
    """
    judged = judge_lines(spark.read.text(landing_dir)).withColumn("load_id", F.lit(load_id or f"load-{uuid.uuid4().hex}"))
    rejected = judged.where("reason IS NOT NULL").select("reason", "line", "load_id")
    quarantined = replace_partitions(rejected, quarantine_path, ["load_id"], label="landed_events_quarantine")
    sound = judged.where("reason IS NULL").select(*EVENT_SCHEMA.fieldNames(), "load_id")
    loaded = replace_partitions(sound, table_path, ["load_id"], label="landed_events_load")
    log.info("landed_events_load: %d lines loaded, %d set aside", loaded, quarantined)
    return {"loaded": loaded, "quarantined": quarantined}
