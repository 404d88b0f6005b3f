"""What races say about an athlete: comparable times, fitness between races, and the training
that led to each race."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridekit.functions.calendar import wall_clock_micros, week_start
from stridekit.operators import series as S
from stridekit.operators.dedupe import distinct_activities, distinct_children
from stridekit.operators.regression import group_moments, slopes
from stridekit.sources import tables

KEYS = S.DEFAULT_KEYS
RACES = ("PR", "R")
# Distance that race times are restated for, in km.
STANDARD_KM = 5.0
BUILDUP_DAYS = 42
HEART_RATE_ZONES = (1, 2, 3, 4, 5)
DAY_MICROS = 86_400 * 1_000_000


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < math.inf)


def race_equivalent_times(activities: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Every race's chip time restated for a flat 5 km.

    The logarithm of the time is taken to be a constant per athlete, plus a multiple of the
    logarithm of the distance, plus a multiple of the climb per km. The two multiples are shared by
    all athletes and fitted over all races. Races without a positive time and distance are left out.
    """
    km, climb = F.col("distance"), F.col("elevation_gain") / F.col("distance")
    races = distinct_activities(activities.where(F.col("event_type").isin(*RACES)), *keys, "timestamp",
                                "chip_time", "distance", "elevation_gain").where(
        (F.col("chip_time") > 0) & (km > 0) & _finite(km) & _finite(F.col("elevation_gain")))
    fit = slopes(group_moments(races, keys, F.log("chip_time"), F.log(km), climb))
    return races.withColumn("fit", fit).select(
        *keys, "id", "timestamp", "chip_time",
        (F.col("chip_time") * F.pow(STANDARD_KM / km, F.col("fit.first"))
         * F.exp(-F.col("fit.second") * climb)).alias("equivalent_time"))


def weekly_inputs(activities: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """For each athlete's weeks but the first, the averages of weekly distance and training load
    over the six weeks before."""
    acts = distinct_activities(activities, *keys, "timestamp", "distance", "suffer_score")
    totals = S.with_period(acts).groupBy(*keys, S.WEEK).agg(
        F.sum("distance").alias("km"), F.sum("suffer_score").cast("double").alias("load"))
    weeks = S.with_week_number(S.gap_fill(totals, keys, S.WEEK, ["km", "load"]), keys)
    return weeks.select(*keys, S.WEEK, "week_no", *[
        S.weighted_lag_sum(c, keys, S.WEEK, S.SIMPLE_WEIGHTS).alias(c) for c in ("km", "load")
    ]).where("week_no > 1").drop("week_no")


def fitness_estimate(activities: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Each athlete's flat 5 km time week by week, also between races, as recent training implies.

    The time is taken to be a constant per athlete plus multiples of the weekly averages of distance
    and load, fitted over all races after an athlete's first week. Athletes without such a race have
    no constant and no rows.
    """
    inputs = weekly_inputs(activities, keys)
    races = race_equivalent_times(activities, keys).withColumn(S.WEEK, week_start("timestamp"))
    moments = group_moments(races.join(inputs, [*keys, S.WEEK]), keys, F.col("equivalent_time"),
                            F.col("km"), F.col("load"))
    fitted = inputs.join(moments, list(keys)).withColumn("fit", slopes(moments))
    return fitted.select(*keys, S.WEEK, (
        F.col("mean") + F.col("fit.first") * (F.col("km") - F.col("mean_1"))
        + F.col("fit.second") * (F.col("load") - F.col("mean_2"))).alias("fitness_time"))


def race_buildup(activities: DataFrame, zones: DataFrame, keys: Sequence[str] = KEYS,
                 days: int = BUILDUP_DAYS) -> DataFrame:
    """Each race beside the athlete's runs of the ``days`` x 24 hours before it.

    Time is cut into stretches of that length. A build-up is the end of one stretch and the beginning
    of the next, so two running totals give it, one backwards and one forwards, and no task holds more
    than one stretch of an athlete's runs however many there are.
    """
    keys = list(keys)
    acts = distinct_activities(activities, *keys, "timestamp", "distance", "suffer_score", "event_type", "chip_time")
    seconds = distinct_children(zones.where(F.col("zone_type") == "heartrate"), "activity_zones", "time")
    per_zone = [F.sum(F.when(F.col("zone_index") == n, F.col("time"))).alias(f"zone_{n}") for n in HEART_RATE_ZONES]
    zone_names = [f"zone_{n}" for n in HEART_RATE_ZONES]
    runs = acts.join(seconds.groupBy("activity_id").agg(*per_zone), F.col("id") == F.col("activity_id"), "left")
    at = wall_clock_micros("timestamp")
    length = days * DAY_MICROS
    is_race = F.col("event_type").isin(*RACES)
    race = acts.where(is_race).withColumn("at", at)

    values = ["distance", "suffer_score", *zone_names]
    run_rows = runs.select(*keys, at.alias("at"), *values, F.lit(None).cast("long").alias("race"))
    marks = [race.select(*keys, (F.col("at") - back).alias("at"), F.col("id").alias("race")) for back in (length, 0)]
    sums = []
    # From the mark to the end of its stretch, runs at the mark included; then from the beginning of
    # the stretch to the mark, runs at the mark left out.
    for mark, order, edge in ((marks[0], F.desc("at"), 0), (marks[1], F.asc("at"), -1)):
        frame = (Window.partitionBy(*keys, "stretch").orderBy(order)
                 .rangeBetween(Window.unboundedPreceding, edge))
        rows = run_rows.unionByName(mark, allowMissingColumns=True).withColumn("stretch", F.floor(F.col("at") / length))
        is_run = F.when(F.col("race").isNull(), 1)
        sums.append(rows.select("race", F.count(is_run).over(frame).alias("n_runs"),
                                F.max("distance").over(frame).alias("longest_run"),
                                *[F.sum(c).over(frame).alias(c) for c in values]).where("race is not null"))
    built = sums[0].unionByName(sums[1]).groupBy("race").agg(
        F.sum("n_runs").alias("n_runs"), F.max("longest_run").alias("longest_run"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in values])

    # The latest earlier start is on the same day, or the last one of an earlier day.
    day = F.to_date("timestamp")
    starts = race.select(*keys, "timestamp", day.alias("day")).distinct()
    last = starts.groupBy(*keys, "day").agg(F.max("timestamp").alias("last")).select(
        *keys, "day", F.lag("last").over(Window.partitionBy(*keys).orderBy("day")).alias("last"))
    earlier = starts.join(last, [*keys, "day"]).select(*keys, "timestamp", F.coalesce(
        F.lag("timestamp").over(Window.partitionBy(*keys, "day").orderBy("timestamp")), "last").alias("previous"))
    since = F.floor((F.col("at") - wall_clock_micros("previous")) / DAY_MICROS)

    total = sum((F.col(c) for c in zone_names), F.lit(0))
    return race.select(*keys, "id", "timestamp", "chip_time", "at").join(earlier, [*keys, "timestamp"]).join(
        built, F.col("id") == F.col("race")).select(
        *keys, "id", "timestamp", "chip_time", "n_runs", "distance", F.coalesce("longest_run", F.lit(0.0)).alias("longest_run"),
        "suffer_score", *[F.when(total != 0, 100 * F.col(c) / total).alias(c) for c in zone_names],
        since.cast("long").alias("days_since_race"))


def race_equivalent_times_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_equivalent_times(tables.activities(spark, tables_dir))


def fitness_estimate_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fitness_estimate(tables.activities(spark, tables_dir))


def race_buildup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_buildup(tables.activities(spark, tables_dir), tables.zones(spark, tables_dir))
