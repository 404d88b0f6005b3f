"""Deleting athletes' data on request from every stored and landed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.plans.load import BROADCAST_KEY_ROWS
from stridekit.sources import tables
from stridekit.sources.files import stage

# Each table's column with the activity id, and whether its rows name the athlete.
PERSONAL = {
    "activities": ("id", True), "activity_splits": ("activity_id", True), "activity_zones": ("activity_id", True),
    "raw_activities": ("id", True), "raw_laps": ("activity_id", False), "raw_zones": ("activity_id", False),
}


def erased_ids(spark: SparkSession, tables_dir: str, athletes: Sequence[int]) -> DataFrame:
    """Every activity id that any table has together with one of ``athletes``."""
    found = [tables.read_table(spark, tables_dir, name).where(F.col("athlete_id").isin(*athletes))
             .select(F.col(key).alias("erased_id")) for name, (key, named) in PERSONAL.items() if named]
    ids = found[0]
    for more in found[1:]:
        ids = ids.unionByName(more)
    return ids.where("erased_id is not null").distinct()


def erase_athletes(spark: SparkSession, tables_dir: str, out_dir: str, athletes: Sequence[int]) -> DataFrame:
    """Write the six tables that hold personal data to ``out_dir``, without the rows of ``athletes``,
    and return how many rows each has lost and kept.

    A row goes if it names one of the athletes or an activity of theirs. All others stay as they are,
    repeated ones too. ``out_dir`` must not have these tables yet: once the job has succeeded, it takes
    the place of ``tables_dir``, whose owner then deletes the old files. A job that stopped half-way is
    run again with a new folder. Applied to its own output, it removes nothing. Before the session ends,
    ``stridekit.session.remove_scratch`` deletes what it has staged.
    """
    ids = stage(spark, erased_ids(spark, tables_dir, athletes), "erased-ids")
    # A few dozen MB at most; more ids are joined by a shuffle.
    theirs = F.broadcast(ids) if ids.count() <= BROADCAST_KEY_ROWS else ids
    summary = []
    for name, (key, named) in PERSONAL.items():
        before = tables.read_table(spark, tables_dir, name)
        others = before.where(~F.coalesce(F.col("athlete_id").isin(*athletes), F.lit(False))) if named else before
        path = tables.table_path(out_dir, name)
        others.join(theirs, F.col(key) == F.col("erased_id"), "left_anti").write.mode("errorifexists").parquet(path)
        kept = spark.read.parquet(path).count()
        summary.append((name, before.count() - kept, kept))
    return spark.createDataFrame(summary, "table_name string, rows_removed bigint, rows_kept bigint")
