"""Runnable reports and jobs.

Each module offers DataFrame-level report functions (taking the input DataFrames and
parameters) and ``*_from_tables(spark, tables)`` runners that read a data folder. Some
reports ship a DuckDB SQL statement (``<name>.sql`` beside the module) that states the
same result in join form; the test suite compares the Spark plan with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the DuckDB statement ``<name>.sql`` shipped with this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
