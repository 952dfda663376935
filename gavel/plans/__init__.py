"""Composed jobs. Each public job takes DataFrames or paths and returns a
DataFrame; the ``*_query`` helpers take ``(spark, base_dir)`` where
``base_dir`` holds one Parquet file per table.

The ``<query>.sql`` files beside the jobs state, in DuckDB SQL over the same
tables, what the deterministic jobs return; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL statement stating what job ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
