"""Weekly distance trends: calendar, gap-filled totals and trailing statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.functions.calendar import in_report_period
from stridekit.functions.numeric import round_half_away
from stridekit.operators import series as S
from stridekit.operators.dedupe import distinct_activities
from stridekit.sources import tables

KEYS = S.DEFAULT_KEYS
# Weekly and monthly reports keep periods of years after this one.
CUTOFF_YEAR = 2018


def weekly_series(activities: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Dense weekly series per key: every week from the first to the last activity week,
    with total distance (km), run count and the week's number from 1."""
    acts = distinct_activities(activities, *keys, "timestamp", "distance")
    totals = S.period_totals(acts, keys, S.WEEK)
    dense = S.gap_fill(totals, keys, S.WEEK, ["total_distance", "n_runs"])
    return S.with_week_number(dense, keys)


def calendar_spine(activities: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Every Monday of each athlete's active span, numbered from 1."""
    return weekly_series(activities, keys).select(*keys, "week", F.col("week_no").cast("int"))


def period_bounds(activities: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """First and last activity week and month of each athlete."""
    return S.period_bounds(activities.select(*keys, "timestamp"), keys)


def weekly_distance(activities: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Gap-filled weekly distance and run count, warm-ups included."""
    return weekly_series(activities, keys).select(*keys, "week", "total_distance", "n_runs")


def _trailing(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    frame = S.trailing_frame(keys, S.WEEK, -S.LOOKBACK_WEEKS, -1)
    prior_sum = F.sum("total_distance").over(frame)
    return series.select(
        *keys, "week", "week_no", "total_distance",
        (F.coalesce(prior_sum, F.lit(0.0)) / S.LOOKBACK_WEEKS).alias("moving_avg"),
        F.stddev_samp("total_distance").over(frame).alias("moving_std"),
    )


def trailing_stddev(activities: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Sample standard deviation of the six calendar weeks before each week (null with
    fewer than two of them), unrounded."""
    return _trailing(weekly_series(activities, keys), keys).select(*keys, "week", "moving_std")


def weighted_moving_averages(activities: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Simple, linear and exponential weighted averages of the six weeks before each week.
    The first week of each athlete has no earlier week and gives no row."""
    ser = weekly_series(activities, keys)
    out = ser.select(
        *keys, "week", "week_no",
        S.weighted_lag_sum("total_distance", keys, S.WEEK, S.SIMPLE_WEIGHTS).alias("simple_avg"),
        S.weighted_lag_sum("total_distance", keys, S.WEEK, S.LINEAR_WEIGHTS).alias("linear_avg"),
        S.weighted_lag_sum("total_distance", keys, S.WEEK, S.EXPONENTIAL_WEIGHTS).alias("exp_avg"),
    )
    return out.filter(F.col("week_no") > 1).drop("week_no")


def weekly_distance_trend(activities: DataFrame, keys: Sequence[str] = KEYS,
                          after_year: int = CUTOFF_YEAR) -> DataFrame:
    """Each week's distance against the simple average of the six weeks before it, plus and
    minus one sample standard deviation, rounded to one decimal (half away from zero).

    The look-back runs over the whole history; the period filter applies afterwards and
    keeps weeks of years after ``after_year`` and every ISO week 1.
    """
    t = _trailing(weekly_series(activities, keys), keys)
    kept = t.filter((F.col("week_no") > 1) & in_report_period(F.col("week"), after_year))
    avg, sd = F.col("moving_avg"), F.col("moving_std")
    return kept.select(
        *keys, "week",
        round_half_away(F.col("total_distance"), 1).alias("total_distance"),
        round_half_away(avg, 1).alias("moving_avg"),
        round_half_away(avg - sd, 1).alias("lower_bound"),
        round_half_away(avg + sd, 1).alias("upper_bound"),
    )


def calendar_spine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar_spine(tables.activities(spark, tables_dir))


def period_bounds_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_bounds(tables.activities(spark, tables_dir))


def weekly_distance_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_distance(tables.activities(spark, tables_dir))


def trailing_stddev_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_stddev(tables.activities(spark, tables_dir))


def weighted_moving_averages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weighted_moving_averages(tables.activities(spark, tables_dir))


def weekly_distance_trend_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_distance_trend(tables.activities(spark, tables_dir))
