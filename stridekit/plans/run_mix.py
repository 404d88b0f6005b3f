"""Run-type mix over months and weekdays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridekit.functions.calendar import iso_weekday
from stridekit.operators import series as S
from stridekit.operators.dedupe import distinct_activities
from stridekit.sources import tables

KEYS = S.DEFAULT_KEYS
CUTOFF_YEAR = 2018
# The four main run types (short, mid, long, intervals); warm-ups and warm-downs are left out.
MAIN_RUN_TYPES = ("S", "M", "L", "I")
# Row order of the weekday matrix.
MATRIX_RUN_TYPES = ("I", "L", "M", "S")
EXCLUDED_RUN_TYPES = ("WU", "WD")
WEEKDAYS = tuple(range(1, 8))


def _monthly_long(activities: DataFrame, keys: Sequence[str],
                  run_types: Sequence[str]) -> DataFrame:
    """Every month from each athlete's first to last activity month (over all run types)
    crossed with ``run_types``; ``n_runs`` is 0 where the athlete has no such run."""
    acts = distinct_activities(activities, *keys, "timestamp", "run_type")
    names = [f"_n_{t}" for t in run_types]
    counts = (S.with_period(acts, period=S.MONTH)
              .groupBy(*keys, S.MONTH)
              .agg(*[F.count(F.when(F.col("run_type") == t, 1)).alias(n)
                     for t, n in zip(run_types, names)]))
    dense = S.gap_fill(counts, keys, S.MONTH, names)
    cells = F.array(*[F.struct(F.lit(t).alias("run_type"), F.col(n).alias("n_runs"))
                      for t, n in zip(run_types, names)])
    return dense.select(*keys, S.MONTH, "is_last", F.inline(cells))


def monthly_run_mix(activities: DataFrame, keys: Sequence[str] = KEYS,
                    after_year: int = CUTOFF_YEAR,
                    run_types: Sequence[str] = MAIN_RUN_TYPES) -> DataFrame:
    """Runs per month and main run type, with the type's rank in its month, fewest runs
    first; ties share the lowest rank and leave gaps."""
    long = _monthly_long(activities, keys, run_types)
    w = Window.partitionBy(*keys, S.MONTH).orderBy("n_runs")
    return (long.filter(F.year(S.MONTH) > after_year)
            .select(*keys, S.MONTH, "run_type", "n_runs",
                    F.rank().over(w).cast("int").alias("rt_rank")))


def monthly_run_mix_trimmed(activities: DataFrame, keys: Sequence[str] = KEYS,
                            after_year: int = CUTOFF_YEAR,
                            run_types: Sequence[str] = MAIN_RUN_TYPES) -> DataFrame:
    """The monthly mix without rank, leaving out each athlete's last (unfinished) month."""
    long = _monthly_long(activities, keys, run_types)
    return (long.filter((F.year(S.MONTH) > after_year) & ~F.col("is_last"))
            .select(*keys, S.MONTH, "run_type", "n_runs"))


def monthly_type_counts(activities: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Runs per athlete, month and run type, for the combinations that occur."""
    acts = distinct_activities(activities, *keys, "timestamp", "run_type")
    return (S.with_period(acts, period=S.MONTH)
            .groupBy(*keys, S.MONTH, "run_type")
            .agg(F.count("*").alias("n_runs")))


def series_endpoints(activities: DataFrame, keys: Sequence[str] = KEYS,
                     after_year: int = CUTOFF_YEAR) -> DataFrame:
    """First and last point of each athlete's monthly series per run type."""
    mix = monthly_run_mix(activities, keys, after_year)
    return (mix.groupBy(*keys, "run_type")
            .agg(F.min(S.MONTH).alias("first_month"),
                 F.min_by("n_runs", S.MONTH).alias("first_runs"),
                 F.max(S.MONTH).alias("last_month"),
                 F.max_by("n_runs", S.MONTH).alias("last_runs")))


def weekday_type_counts(activities: DataFrame, keys: Sequence[str] = KEYS,
                        after_year: int = CUTOFF_YEAR,
                        run_types: Sequence[str] = MATRIX_RUN_TYPES) -> DataFrame:
    """Runs per athlete, ISO weekday and main run type: 28 rows for every athlete with any
    stored activity, 0 where there are none.

    One conditional aggregation per athlete builds the whole grid, so athletes with no
    qualifying runs still get their zero rows without a calendar join.
    """
    grid = _weekday_grid(activities, keys, after_year, run_types)
    long = F.array(*[F.struct(F.lit(d).alias("weekday"), F.lit(t).alias("run_type"),
                              F.col(_cell(d, t)).alias("n_runs"))
                     for d in WEEKDAYS for t in run_types])
    return grid.select(*keys, F.inline(long))


def _cell(day: int, run_type: str) -> str:
    return f"_c_{day}_{run_type}"


def _weekday_grid(activities: DataFrame, keys: Sequence[str], after_year: int,
                  run_types: Sequence[str]) -> DataFrame:
    """One row per athlete with the run count of every weekday and run type as a column."""
    acts = distinct_activities(activities, *keys, "timestamp", "run_type")
    chosen = (F.year("timestamp") > after_year) & ~F.col("run_type").isin(*EXCLUDED_RUN_TYPES)
    day = iso_weekday("timestamp")
    return acts.groupBy(*keys).agg(
        *[F.count(F.when(chosen & (day == d) & (F.col("run_type") == t), 1)).alias(_cell(d, t))
          for d in WEEKDAYS for t in run_types])


def weekday_matrix(activities: DataFrame, keys: Sequence[str] = KEYS,
                   after_year: int = CUTOFF_YEAR) -> DataFrame:
    """Run counts as a run type x weekday matrix: four rows per athlete, columns
    ``day_1`` (Monday) to ``day_7`` (Sunday). The rows are cut straight out of the
    athlete's count row, so no pivot aggregation is needed."""
    grid = _weekday_grid(activities, keys, after_year, MATRIX_RUN_TYPES)
    rows = F.array(*[F.struct(F.lit(t).alias("run_type"),
                              *[F.col(_cell(d, t)).cast("bigint").alias(f"day_{d}")
                                for d in WEEKDAYS])
                     for t in MATRIX_RUN_TYPES])
    return grid.select(*keys, F.inline(rows))


def monthly_run_mix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_run_mix(tables.activities(spark, tables_dir))


def monthly_run_mix_trimmed_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_run_mix_trimmed(tables.activities(spark, tables_dir))


def monthly_type_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_type_counts(tables.activities(spark, tables_dir))


def series_endpoints_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_endpoints(tables.activities(spark, tables_dir))


def weekday_type_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekday_type_counts(tables.activities(spark, tables_dir))


def weekday_matrix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekday_matrix(tables.activities(spark, tables_dir))
