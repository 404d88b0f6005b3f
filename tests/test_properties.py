"""Plan shape and properties that must hold on any data."""

import os
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stridekit.plans import races, training, trends, zones
from stridekit.sources import tables

BAD_OPERATORS = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
                 "ArrowEvalPython", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_rows_are_never_broadcast(spark, sf001):
    assert "Broadcast" not in _plan(zones.weekly_zone_time_from_tables(spark, sf001))


def test_efforts_are_reduced_to_one_row_per_run(spark, sf001):
    plan = _plan(training.best_efforts_from_tables(spark, sf001))
    assert re.search(r"Join[^\n]*activity_id.*Aggregate\(key=\[activity_id#\w+\], functions=\[min\(", plan, re.S)


def test_density_points_are_not_grouped_or_shuffled(spark, sf001):
    above = _plan(races.pace_distribution_from_tables(spark, sf001)).split("Generate")[0]
    assert not re.search("Aggregate|Exchange|Sort", above)


def test_reports_do_not_depend_on_other_athletes(spark, sf001):
    acts = tables.activities(spark, sf001)
    one = acts.select("athlete_id").distinct().orderBy("athlete_id").first()[0]
    alone = trends.weekly_distance_trend(acts.filter(F.col("athlete_id") == one))
    within = trends.weekly_distance_trend(acts).filter(F.col("athlete_id") == one)
    # Compared as collected rows: Spark 4.1's rewrite of exceptAll fails with an internal
    # attribute error over some join-and-aggregate plans, so it is not used here.
    assert sorted(alone.collect()) == sorted(within.collect())


def test_results_do_not_depend_on_partitioning(spark, sf001):
    acts = tables.activities(spark, sf001)
    splits = tables.splits(spark, sf001)
    a = races.race_split_profile(acts.repartition(3), splits.repartition(2))
    b = races.race_split_profile(acts.repartition(17, "id"), splits.repartition(11))
    assert sorted(a.collect()) == sorted(b.collect())


def test_unrounded_shares_sum_to_100(spark, sf001):
    df = zones.rolling_zone_share_unrounded_from_tables(spark, sf001)
    sums = (df.groupBy("athlete_id", "week")
            .agg(F.sum("moving_percentage").alias("s"), F.count("moving_percentage").alias("n"))
            .filter(F.col("n") > 0))
    bad = sums.filter(F.abs(F.col("s") - 100) > 1e-6).count()
    assert bad == 0 and sums.count() > 0


def test_prior_best_never_rises(spark, sf001):
    df = races.prior_best_from_tables(spark, sf001)
    acts = tables.activities(spark, sf001).select("id", "timestamp").dropDuplicates(["id"])
    w = Window.partitionBy("athlete_id", "location").orderBy("timestamp", "id")
    ordered = df.join(acts, "id").withColumn("prev", F.lag("prior_best").over(w))
    assert ordered.filter(F.col("prior_best") > F.col("prev")).count() == 0


@pytest.fixture(scope="module")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
