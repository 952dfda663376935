"""Reading the landed tables.

A base directory holds one Parquet file (or directory) per table, named
``<table>.parquet``. Reads are lazy; Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gavel.sources.schemas import FEEDS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Reads table ``name`` below ``base_dir``, under ``schema`` when one is declared."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base)["auctions"]``. Feeds are read under their declared schema."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name, FEEDS.get(name))
