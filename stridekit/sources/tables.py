"""Reading the Parquet tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet`` (a file or a
folder of part files). Readers return lazy DataFrames, so the columns a report uses and
the filters it applies are pushed into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stridekit import schemas

STORED_SCHEMAS = {
    "activities": schemas.ACTIVITY,
    "activity_splits": schemas.SPLIT,
    "activity_zones": schemas.ZONE,
    "run_log": schemas.RUN_LOG,
    "raw_activities": schemas.RAW_ACTIVITY,
    "raw_laps": schemas.RAW_LAPS,
    "raw_zones": schemas.RAW_ZONES,
    "raw_geocodes": schemas.RAW_GEOCODE,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in the data folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared column order."""
    df = spark.read.parquet(table_path(base, name))
    schema = STORED_SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


def activities(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "activities")


def splits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "activity_splits")


def zones(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "activity_zones")


def run_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "run_log")


def raw_activities(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_activities")


def raw_laps(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_laps")


def raw_zones(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_zones")


def raw_geocodes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_geocodes")
