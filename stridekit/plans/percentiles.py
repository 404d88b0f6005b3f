"""Where a parkrun pace stands among all athletes at a location, kept up to date by every load.

The stored summary counts how often each whole pace (s/km) occurs per location and split. Paces have a
few hundred values, so the summary stays small, summaries simply add up, and percentiles are exact. Each
load appends the counts of its own parkruns together with their ids in a single write, so one that is
repeated, or resumed after it stopped half-way, counts no run twice and misses none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridekit.operators.dedupe import distinct_activities
from stridekit.plans import load
from stridekit.plans.races import PARKRUN, race_split_profile
from stridekit.sources.files import path_exists, stage

PERCENTILES = (10, 25, 50, 75, 90)
GROUP = ("location", "split_index")
SCHEMA = "run_id bigint, location string, split_index int, pace int, n bigint"


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Counts (without run_id) and the ids of the runs that they cover (with nothing else)."""
    return spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], SCHEMA)


def uncounted_parkruns(spark: SparkSession, activities: DataFrame, path: str) -> DataFrame:
    """Parkruns that the summary in ``path`` doesn't cover yet."""
    counted = read_summary(spark, path).where("run_id is not null").select(F.col("run_id").alias("id"))
    return distinct_activities(activities.where(F.col("event_type") == PARKRUN)).join(counted, "id", "left_anti")


def add_parkruns(parkruns: DataFrame, splits: DataFrame, path: str) -> None:
    """Add parkruns that the summary doesn't cover yet, given at least their own splits."""
    paces = race_split_profile(parkruns, splits).where("split_time is not null")
    counts = paces.groupBy(*GROUP, F.col("split_time").cast("int").alias("pace")).agg(F.count("*").alias("n"))
    ids = parkruns.select(F.col("id").alias("run_id"))
    ids.unionByName(counts, allowMissingColumns=True).write.mode("append").parquet(path)


def pace_percentiles(summary: DataFrame, percentiles: Sequence[int] = PERCENTILES) -> DataFrame:
    """For each location and split, the lowest pace that at least so many percent of all splits reach."""
    paces = summary.where("run_id is null").groupBy(*GROUP, "pace").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*GROUP)
    ranked = paces.select(*GROUP, "pace", F.sum("n").over(group).alias("n_splits"),
                          F.sum("n").over(group.orderBy("pace")).alias("reached"))
    wanted = ranked.withColumn("percentile", F.explode(F.array(*[F.lit(p) for p in percentiles])))
    return (wanted.where(F.col("reached") * 100 >= F.col("percentile") * F.col("n_splits"))
            .groupBy(*GROUP, "percentile").agg(F.min("pace").alias("pace"), F.first("n_splits").alias("n_splits")))


def load_and_rank_paces(spark: SparkSession, batch: load.Batch, store: load.TableStore, path: str,
                        run_time: str | None = None) -> DataFrame:
    """Load the batch, add its parkruns to the summary in ``path`` and return the percentiles.

    Stored splits are read once, when the summary is made; later loads read those of their own batch.
    """
    if not path_exists(spark, path):
        add_parkruns(uncounted_parkruns(spark, store.read(spark, "activities"), path),
                     store.read(spark, "activity_splits"), path)
    load.incremental_load(spark, batch, store, run_time)
    fresh = stage(spark, uncounted_parkruns(spark, store.read(spark, "activities"), path), "new-parkruns")
    splits, _ = load.child_rows(fresh, batch.raw_laps, batch.raw_zones)
    add_parkruns(fresh, splits, path)
    return pace_percentiles(read_summary(spark, path))
