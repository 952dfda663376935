"""Pieces that the text operators share."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.session import run_dir

# A word is a run of anything but the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in the text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold(doc_id: Column, parts: int) -> Column:
    """The document's fold, 0 to parts - 1, from the CRC-32 of its id written as text; null for a null id."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(parts))


def release_finished(spark: SparkSession) -> None:
    """Lets Spark free the shuffle files and broadcasts of finished work.

    It does so once the handles to them have been collected, which a driver
    with memory to spare puts off.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes the rows to a fresh table in the shared folder and reads them back.

    Later steps then start from files that outlive a lost executor, and read
    the table as often as they need without computing it again.
    """
    path = f"{run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
