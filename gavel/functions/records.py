"""Cleaning nested records by their declared schema.

The schema is walked once on the driver to build one ``select``; the rows
themselves are cleaned by built-in expressions on the executors:

* declared date fields are parsed from ISO-8601 text (``date`` or ``datetime``);
* every other string, at any depth, is scrubbed to one-line ASCII;
* objects (structs and maps) become JSON text of their cleaned values, with
  null fields written as JSON null; an object nested in an object becomes a
  JSON string inside the JSON text;
* list elements are cleaned one by one, objects in a list becoming JSON text;
* numbers, booleans and nulls pass through.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from gavel.functions.iso import is_iso, iso_date, iso_utc_datetime
from gavel.functions.text import scrub_text

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def clean_value(c: Column, dtype: DataType) -> Column:
    """Cleans one value of type ``dtype`` (no date conversion at this level)."""
    if isinstance(dtype, StringType):
        return scrub_text(c)
    if isinstance(dtype, StructType):
        return object_to_clean_json(c, dtype)
    if isinstance(dtype, MapType):
        cleaned = F.transform_values(c, lambda _k, v: clean_value(v, dtype.valueType))
        return F.when(c.isNotNull(), F.to_json(cleaned, _JSON_OPTIONS))
    if isinstance(dtype, ArrayType):
        return F.transform(c, lambda x: clean_value(x, dtype.elementType))
    return c


def object_to_clean_json(c: Column, dtype: StructType) -> Column:
    """JSON object text of a struct's cleaned fields; null for a null struct."""
    fields = [clean_value(c.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]
    return F.when(c.isNotNull(), F.to_json(F.struct(*fields), _JSON_OPTIONS))


def _convert_date_field(c: Column, kind: str, legacy_offset_sign: bool) -> Column:
    if kind == "date":
        return iso_date(c)
    if kind == "datetime":
        return iso_utc_datetime(c, legacy_offset_sign)
    raise ValueError(f"unknown date kind {kind!r}; use 'date' or 'datetime'")


def clean_records(
    df: DataFrame,
    date_fields: Mapping[str, str],
    legacy_offset_sign: bool = False,
    validity_column: str | None = "is_valid",
) -> DataFrame:
    """Cleans every top-level column of ``df`` by its type.

    ``date_fields`` maps a top-level string column to ``"date"`` (the date as
    written) or ``"datetime"`` (UTC wall clock). With ``validity_column`` set,
    adds a boolean that is FALSE when a declared date field holds non-null
    text that is not ISO-8601 (that field is then null).
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in date_fields:
            out.append(_convert_date_field(c, date_fields[f.name], legacy_offset_sign).alias(f.name))
        else:
            out.append(clean_value(c, f.dataType).alias(f.name))
    if validity_column:
        valid = F.lit(True)
        for name in date_fields:
            valid = valid & F.coalesce(is_iso(F.col(name)), F.lit(True))
        out.append(valid.alias(validity_column))
    return df.select(*out)


def invalid_date_fields(df: DataFrame, key: str, date_fields: Mapping[str, str]) -> DataFrame:
    """One row per record and declared date field holding non-ISO text.

    A single pass: each record is expanded into (field, value) pairs and the
    failures kept. Null is not a failure.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("value")) for name in date_fields])
    )
    return (
        df.select(key, pairs.alias("p"))
        .select(key, "p.field", "p.value")
        .filter(F.col("value").isNotNull() & ~is_iso(F.col("value")))
    )
