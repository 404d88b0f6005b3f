"""Gap-filled calendars and trailing statistics over weekly and monthly series.

Series are built in three steps that keep every shuffle small and skew-proof:

1. aggregate the activity rows to one row per key and period (partial aggregation runs
   before the shuffle, so an athlete with a third of all rows sends one row per period
   from each map task);
2. fill the gaps with one window per key: each present period emits itself and the empty
   periods up to the next present one (``lead`` + ``explode(sequence)``), with no
   calendar join and no min/max pass;
3. compute trailing statistics with row frames over the dense series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridekit.functions.calendar import month_start, week_start

DEFAULT_KEYS = ("athlete_id",)
WEEK = "week"
MONTH = "month"


def _step(period: str) -> Column:
    return F.expr("INTERVAL 7 DAYS") if period == WEEK else F.expr("INTERVAL 1 MONTH")


def _previous(period_col: Column, period: str) -> Column:
    return F.date_sub(period_col, 7) if period == WEEK else F.add_months(period_col, -1)


def with_period(df: DataFrame, ts_col: str = "timestamp", period: str = WEEK) -> DataFrame:
    """Add the period start (Monday of the week, or first of the month) as a date."""
    fn = week_start if period == WEEK else month_start
    return df.withColumn(period, fn(ts_col))


def gap_fill(totals: DataFrame, keys: Sequence[str], period: str,
             values: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Dense series from sparse per-period totals.

    ``totals`` has one row per key and present period. The output has one row per key and
    every period from the key's first to its last present period; ``values`` are 0 in the
    added periods, ``carry`` columns are null there. A column ``is_last`` marks each key's
    last period.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(period)
    nxt = F.lead(period).over(w)
    stepped = totals.select(
        *keys, period, *values, *carry,
        F.coalesce(_previous(nxt, period), F.col(period)).alias("_until"),
        nxt.isNull().alias("_last_present"),
    )
    filled = stepped.select(
        *keys,
        F.col(period).alias("_present"),
        F.explode(F.sequence(F.col(period), F.col("_until"), _step(period))).alias("_p"),
        *values, *carry, "_last_present",
    )
    same = F.col("_p") == F.col("_present")
    return filled.select(
        *keys,
        F.col("_p").alias(period),
        *[F.when(same, F.col(v)).otherwise(F.lit(0).cast(filled.schema[v].dataType)).alias(v)
          for v in values],
        *[F.when(same, F.col(c)).alias(c) for c in carry],
        (same & F.col("_last_present")).alias("is_last"),
    )


def period_totals(activities: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                  period: str = WEEK) -> DataFrame:
    """Distance (km) and number of runs per key and period, present periods only.
    ``activities`` must already be free of copies."""
    return (with_period(activities, period=period)
            .groupBy(*keys, period)
            .agg(F.sum("distance").alias("total_distance"), F.count("*").alias("n_runs")))


def period_bounds(activities: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """First and last week and month of each key, over all of its activities."""
    lo, hi = F.min("timestamp"), F.max("timestamp")
    return (activities.groupBy(*keys)
            .agg(lo.alias("_lo"), hi.alias("_hi"))
            .select(*keys,
                    week_start("_lo").alias("first_week"), week_start("_hi").alias("last_week"),
                    month_start("_lo").alias("first_month"), month_start("_hi").alias("last_month")))


def trailing_frame(keys: Sequence[str], period: str, lo: int, hi: int):
    return Window.partitionBy(*keys).orderBy(period).rowsBetween(lo, hi)


# Weights of the six weeks before a week, lag i = 1 ... 6.
LOOKBACK_WEEKS = 6
SIMPLE_WEIGHTS = tuple(1 / 6 for _ in range(1, 7))
LINEAR_WEIGHTS = tuple((7 - i) / 21 for i in range(1, 7))
_EXP_RAW = tuple(math.exp(-2 * i / 7) for i in range(1, 7))
EXPONENTIAL_WEIGHTS = tuple(x / sum(_EXP_RAW) for x in _EXP_RAW)


def weighted_lag_sum(value: str, keys: Sequence[str], period: str,
                     weights: Sequence[float]) -> Column:
    """Sum over lags i = 1 ... n of weight_i * value(period - i); lags before the first
    period add nothing and the sum is not rescaled."""
    w = Window.partitionBy(*keys).orderBy(period)
    total = F.lit(0.0)
    for i, weight in enumerate(weights, start=1):
        total = total + F.lit(weight) * F.lag(value, i, 0.0).over(w)
    return total


def with_week_number(df: DataFrame, keys: Sequence[str], period: str = WEEK) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(period)
    return df.withColumn(f"{period}_no", F.row_number().over(w))
