"""Time in training zones per week: totals, running totals and rolling shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridekit.functions.calendar import in_report_period, month_start, week_start
from stridekit.functions.numeric import round_half_away
from stridekit.operators import series as S
from stridekit.operators.dedupe import distinct_activities, distinct_children
from stridekit.sources import tables

KEYS = S.DEFAULT_KEYS
CUTOFF_YEAR = 2018
HEART_RATE = "heartrate"
HEART_RATE_ZONES = 5
# The rolling share covers the current week and the five before it.
SHARE_WEEKS = 6


def weekly_zone_time(activities: DataFrame, zones: DataFrame,
                     keys: Sequence[str] = KEYS) -> DataFrame:
    """Seconds per athlete, week, zone type and zone index, from stored zone rows whose
    activity is stored; athlete and week come from the activity."""
    acts = distinct_activities(activities, *keys, "timestamp")
    z = distinct_children(zones, "activity_zones", "time")
    # Both sides grow with the store and compress so well that their files look small enough
    # to broadcast; a merge join keeps them out of the driver's memory.
    joined = z.join(acts.hint("merge"), z.activity_id == acts.id, "inner")
    return (joined.groupBy(*[acts[k] for k in keys], week_start(acts.timestamp).alias("week"),
                           z.zone_type, z.zone_index)
            .agg(F.sum(z.time).alias("seconds")))


def _zone_seconds_per_activity(zones: DataFrame, zone_type: str, n_zones: int) -> DataFrame:
    """One row per activity with zone rows of ``zone_type``: seconds in zones 1 ... n as
    columns ``_z1`` ... ``_zn`` (0 for a zone without a row)."""
    z = zones.filter((F.col("zone_type") == zone_type) & F.col("zone_index").between(1, n_zones))
    # Rows of one activity, zone type and zone index are copies, so the zone's seconds are
    # the max over its rows: copies are removed by the same partial aggregation that
    # pivots the zones, with one shuffle on the activity id and no separate distinct.
    return z.groupBy("activity_id").agg(
        *[F.coalesce(F.max(F.when(F.col("zone_index") == i, F.col("time"))),
                     F.lit(0).cast("bigint")).alias(f"_z{i}")
          for i in range(1, n_zones + 1)])


def _zone_weeks(activities: DataFrame, zones: DataFrame, keys: Sequence[str],
                zone_type: str, n_zones: int) -> DataFrame:
    """One row per athlete and calendar week (first to last activity week) with the week's
    seconds in each zone as columns ``_z1`` ... ``_zn`` and the week's number."""
    acts = distinct_activities(activities, *keys, "timestamp")
    cols = [f"_z{i}" for i in range(1, n_zones + 1)]
    per_activity = _zone_seconds_per_activity(zones, zone_type, n_zones)
    joined = acts.join(per_activity, acts.id == per_activity.activity_id, "left")
    weekly = (joined.groupBy(*[acts[k] for k in keys], week_start(acts.timestamp).alias("week"))
              .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols]))
    dense = S.gap_fill(weekly, keys, S.WEEK, cols)
    return S.with_week_number(dense, keys)


def _stack_zones(df: DataFrame, keys: Sequence[str], n_zones: int,
                 per_zone: dict[str, str], shared: Sequence[str] = ()) -> DataFrame:
    """Unpivot the zone columns into one row per zone; ``shared`` columns repeat on
    every zone row of the week."""
    cells = F.array(*[
        F.struct(F.lit(i).alias("zone"), F.col(f"_z{i}").alias("time"),
                 *[F.col(f"{prefix}{i}").alias(name) for name, prefix in per_zone.items()],
                 *[F.col(c) for c in shared])
        for i in range(1, n_zones + 1)])
    return df.select(*keys, "week", F.inline(cells))


def _rolling_share(activities: DataFrame, zones: DataFrame, keys: Sequence[str],
                   after_year: int, rounded: bool) -> DataFrame:
    n = HEART_RATE_ZONES
    weeks = _zone_weeks(activities, zones, keys, HEART_RATE, n)
    frame = S.trailing_frame(keys, S.WEEK, -(SHARE_WEEKS - 1), 0)
    # The sums are columns before the shares use them, since every mention of a window function
    # would be computed again.
    spans = weeks.select("*", *[F.sum(f"_z{i}").over(frame).alias(f"_s{i}") for i in range(1, n + 1)])
    total = sum([F.col(f"_s{i}") for i in range(2, n + 1)], F.col("_s1"))
    shares = []
    for i in range(1, n + 1):
        pct = F.when(total != 0, F.col(f"_s{i}") * 100.0 / total)
        shares.append((round_half_away(pct, 1) if rounded else pct).alias(f"_p{i}"))
    with_share = spans.select(*keys, "week", "week_no",
                              *[f"_z{i}" for i in range(1, n + 1)], *shares)
    kept = with_share.filter((F.col("week_no") > SHARE_WEEKS) &
                             in_report_period(F.col("week"), after_year))
    return _stack_zones(kept, keys, n, {"moving_percentage": "_p"})


def rolling_zone_share(activities: DataFrame, zones: DataFrame, keys: Sequence[str] = KEYS,
                       after_year: int = CUTOFF_YEAR) -> DataFrame:
    """Each heart-rate zone's percentage of the last six weeks' heart-rate zone time
    (this week and the five before), rounded to one decimal; null when that time is 0.
    Each athlete's first six calendar weeks give no rows."""
    return _rolling_share(activities, zones, keys, after_year, rounded=True)


def rolling_zone_share_unrounded(activities: DataFrame, zones: DataFrame,
                                 keys: Sequence[str] = KEYS,
                                 after_year: int = CUTOFF_YEAR) -> DataFrame:
    """As ``rolling_zone_share`` with unrounded percentages."""
    return _rolling_share(activities, zones, keys, after_year, rounded=False)


def running_zone_time(activities: DataFrame, zones: DataFrame,
                      keys: Sequence[str] = KEYS) -> DataFrame:
    """Cumulative heart-rate zone seconds per zone, and over all zones, week by week."""
    n = HEART_RATE_ZONES
    weeks = _zone_weeks(activities, zones, keys, HEART_RATE, n)
    frame = S.trailing_frame(keys, S.WEEK, Window.unboundedPreceding, 0)
    cums = weeks.select(*keys, "week", *[f"_z{i}" for i in range(1, n + 1)],
                        *[F.sum(f"_z{i}").over(frame).cast("bigint").alias(f"_c{i}") for i in range(1, n + 1)])
    out = cums.withColumn("all_cum", sum([F.col(f"_c{i}") for i in range(2, n + 1)], F.col("_c1")))
    return _stack_zones(out, keys, n, {"zone_cum": "_c"}, shared=["all_cum"])


def zone_time_by_run_type(activities: DataFrame, zones: DataFrame, keys: Sequence[str] = KEYS,
                          zone_type: str = HEART_RATE,
                          n_zones: int = HEART_RATE_ZONES) -> DataFrame:
    """Heart-rate zone seconds per athlete, month and run type, with each zone's share of
    that run type's zone time in the month (null when it is 0).

    Shows how intensity differs between easy runs and sessions. Only activities with zone
    rows of ``zone_type`` count; every zone 1 ... n appears for each athlete, month and run
    type that has such an activity.
    """
    acts = distinct_activities(activities, *keys, "timestamp", "run_type")
    per_activity = _zone_seconds_per_activity(zones, zone_type, n_zones)
    joined = acts.join(per_activity, acts.id == per_activity.activity_id, "inner")
    cols = [f"_z{i}" for i in range(1, n_zones + 1)]
    monthly = (joined.groupBy(*[acts[k] for k in keys], month_start(acts.timestamp).alias("month"),
                              acts.run_type)
               .agg(*[F.sum(c).cast("bigint").alias(c) for c in cols]))
    total = sum([F.col(c) for c in cols[1:]], F.col(cols[0]))
    cells = F.array(*[F.struct(F.lit(i).alias("zone"), F.col(c).alias("seconds"))
                      for i, c in enumerate(cols, start=1)])
    stacked = monthly.select(*keys, "month", "run_type", total.alias("_total"), F.inline(cells))
    return stacked.select(*keys, "month", "run_type", "zone", "seconds",
                          F.when(F.col("_total") != 0,
                                 F.col("seconds") * 100.0 / F.col("_total")).alias("share"))


def weekly_zone_time_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_zone_time(tables.activities(spark, tables_dir), tables.zones(spark, tables_dir))


def rolling_zone_share_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_zone_share(tables.activities(spark, tables_dir),
                              tables.zones(spark, tables_dir))


def rolling_zone_share_unrounded_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_zone_share_unrounded(tables.activities(spark, tables_dir),
                                        tables.zones(spark, tables_dir))


def running_zone_time_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_zone_time(tables.activities(spark, tables_dir),
                             tables.zones(spark, tables_dir))


def zone_time_by_run_type_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_time_by_run_type(tables.activities(spark, tables_dir),
                                 tables.zones(spark, tables_dir))
