"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.session import checkpoint_root

PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of a data folder. Python workers are also told where this package lies, so that a
    local session needs no PYTHONPATH; a cluster gets the package as its users ship it."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", PACKAGE_ROOT)
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay, so lengths and positions do not change."""
    return F.translate(text, UPPER, LOWER)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def staged(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, so that later steps
    read it instead of repeating the work, also after executors are lost."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def joinable(df: DataFrame, rows: int) -> DataFrame:
    """``df`` (staged) marked for broadcast if it has at most ``rows`` rows; a larger one is
    left to a shuffle join, whose skewed keys adaptive execution splits."""
    return F.broadcast(df) if df.count() <= rows else df


#: Keys with more than this share of all rows are looked up in a broadcast table instead of being
#: brought together; there can't be more of them than its inverse.
HOT_SHARE = 0.001


def with_labels(rows: DataFrame, labels: DataFrame, total: Column | int, spread: Column) -> DataFrame:
    """``rows`` (key, ...) with the ``label`` of their key, null without one, also if a few keys have
    most rows. ``labels`` (key, label, size), which is read twice, has one row for each key and its
    number of rows, of ``total`` in all. Rows that have their label early are then dealt to tasks by
    ``spread``, of the key's type."""
    hot = labels.where(F.col("size") > HOT_SHARE * total).select(F.col("key").alias("hot_key"), F.col("label").alias("hot"))
    early = rows.join(F.broadcast(hot), F.col("key") == F.col("hot_key"), "left")
    dealt = early.withColumn("dealt", F.when(F.col("hot").isNull(), F.col("key")).otherwise(spread))
    late = labels.select(F.col("key").alias("dealt"), F.col("label").alias("late"))
    return dealt.join(late, "dealt", "left").select(
        *rows.columns, F.coalesce("hot", "late").alias("label"))


def uniform(*key: Column | str) -> Column:
    """A number in (0, 1) that depends only on ``key``: the top 53 bits of its hash."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
