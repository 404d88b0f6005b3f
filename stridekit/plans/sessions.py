"""How runs add up: training sessions of several runs, and each athlete's running year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridekit.operators import series as S
from stridekit.operators.dedupe import distinct_activities
from stridekit.operators.enrich import MISSING
from stridekit.operators.ordered import merged_intervals
from stridekit.sources import tables

KEYS = S.DEFAULT_KEYS
# Runs that start less than this after another has ended belong to its session.
GAP_MINUTES = 30
WARMUPS = ("WU", "WD")


def training_sessions(activities: DataFrame, keys: Sequence[str] = KEYS,
                      gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Warm-up, workout and warm-down joined into one session each, with the main run: the longest
    one that isn't a warm-up or warm-down, if there is any (ties: the smallest id)."""
    acts = distinct_activities(activities, *keys, "timestamp", "time", "distance", "run_type")
    lasting = F.make_dt_interval(secs=F.greatest("time", F.lit(0)))
    runs = merged_intervals(acts.withColumn("end", F.col("timestamp") + lasting), keys, "timestamp", "end",
                            F.make_dt_interval(mins=F.lit(gap_minutes)), F.to_date("timestamp"))
    warmup = F.col("run_type").isin(*WARMUPS)
    main = F.min(F.struct(warmup, -F.col("distance"), "id", "run_type"))
    return runs.groupBy(*keys, F.col("merged_start").alias("session_start")).agg(
        F.max("end").alias("session_end"), F.count("*").alias("n_runs"), F.sum("distance").alias("distance"),
        F.sum(F.when(warmup, F.col("distance")).otherwise(0.0)).alias("warmup_distance"), main.alias("main")
    ).select(*keys, "session_start", "session_end", "n_runs", "distance", "warmup_distance",
             F.col("main.id").alias("main_id"), F.col("main.run_type").alias("run_type"))


def year_in_review(activities: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Each athlete's runs, distance, climb, active days, longest streak of successive days, longest
    run and most frequent location in every calendar year.

    Runs are first summed up by day and location. All else comes from these sums, so windows and
    groups stay small however many runs an athlete has.
    """
    keys = list(keys)
    acts = distinct_activities(activities, *keys, "timestamp", "distance", "elevation_gain", "location")
    daily = acts.groupBy(*keys, F.to_date("timestamp").alias("day"), "location").agg(
        F.count("*").alias("n_runs"), F.sum("distance").alias("distance"),
        F.sum("elevation_gain").alias("elevation_gain"), F.min(F.struct(-F.col("distance"), "id")).alias("longest")
    ).withColumn("year", F.year("day"))
    year = [*keys, "year"]
    days = daily.select(*year, "day").distinct()
    # Successive days have the same distance from their place in the year's list of days.
    streak = F.date_sub("day", F.row_number().over(Window.partitionBy(*year).orderBy("day")))
    streaks = days.withColumn("streak", streak).groupBy(*year, "streak").agg(F.count("*").alias("n")).groupBy(*year).agg(
        F.sum("n").alias("active_days"), F.max("n").alias("longest_streak"))
    places = daily.where(F.col("location") != MISSING).groupBy(*year, "location").agg(
        F.sum("n_runs").alias("n")).groupBy(*year).agg(F.min(F.struct(-F.col("n"), "location")).alias("top"))
    totals = daily.groupBy(*year).agg(
        F.sum("n_runs").alias("n_runs"), F.sum("distance").alias("distance"),
        F.sum("elevation_gain").alias("elevation_gain"), F.min("longest").alias("longest"))
    return totals.join(streaks, year).join(places, year, "left").select(
        *year, "n_runs", "distance", "elevation_gain", "active_days", "longest_streak",
        F.col("longest.id").alias("longest_run_id"), F.col("top.location").alias("top_location"))


def training_sessions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_sessions(tables.activities(spark, tables_dir))


def year_in_review_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return year_in_review(tables.activities(spark, tables_dir))
