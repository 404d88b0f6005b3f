"""Parkrun reports: split profiles, pace densities, best-time progression and calendars.

A parkrun is a stored activity with event type ``PR``. Some reports leave out races on
excluded dates (by default 2019-11-09).
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridekit.functions.bands import HEART_RATE_EDGES, PACE_EDGES, falling_band, rising_band
from stridekit.functions.calendar import date_text, format_minutes_seconds
from stridekit.functions.numeric import pace_seconds_per_km, round_half_even_int
from stridekit.operators import series as S
from stridekit.operators.dedupe import distinct_activities, distinct_on
from stridekit.operators.ordered import running_position_and_prior_min
from stridekit.sources import tables

KEYS = S.DEFAULT_KEYS
PARKRUN = "PR"
EXCLUDED_DATES = ("2019-11-09",)
CUTOFF_YEAR = 2018
# Splits shown in a race profile.
PROFILE_SPLITS = 5
# Resting heart rate drawn as split 0 of every heart-rate profile.
BASELINE_HR = 121.0
# Pace density: Gaussian kernel of bandwidth 5 s/km on whole paces 180 ... 255 s/km.
DENSITY_BANDWIDTH = 5.0
PACE_GRID = (180, 255)
PODIUM = {1: "1st", 2: "2nd", 3: "3rd"}
# Earlier parkruns at a location that a race's pace is compared with.
PACE_TREND_RACES = 5


def _dates(values: Sequence[str]) -> list[dt.date]:
    return [dt.date.fromisoformat(v) if isinstance(v, str) else v for v in values]


def parkruns(activities: DataFrame, keys: Sequence[str] = KEYS,
             excluded_dates: Sequence[str] = EXCLUDED_DATES) -> DataFrame:
    """Stored parkruns, copies removed, without races on ``excluded_dates``."""
    acts = distinct_activities(activities.filter(F.col("event_type") == PARKRUN))
    if excluded_dates:
        acts = acts.filter(~F.to_date("timestamp").isin(*_dates(excluded_dates)))
    return acts


def _profile_rows(activities: DataFrame, splits: DataFrame, keys: Sequence[str],
                  excluded_dates: Sequence[str], max_split: int) -> DataFrame:
    """One row per parkrun and split 1 ... ``max_split``: date, location, pace, heart rate."""
    races = parkruns(activities, keys, excluded_dates).select(
        *keys, "id", "timestamp", "location")
    # Few runs are parkruns, so their splits are picked out before anything is shuffled;
    # copies then collapse in the distinct's partial aggregation in each map task.
    sp = distinct_on(splits.filter(F.col("split_index") <= max_split)
                     .join(races.select("id"), F.col("activity_id") == F.col("id"), "left_semi")
                     .select("activity_id", "split_index", "average_speed", "average_hr"),
                     ["activity_id", "split_index"])
    joined = sp.join(races, sp.activity_id == races.id, "inner")
    return joined.select(
        *keys, "id", date_text("timestamp").alias("date"), "location", "split_index",
        round_half_even_int(pace_seconds_per_km(F.col("average_speed"))).alias("split_time"),
        "average_hr")


def _with_location_mean(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach the mean heart rate of the athlete's rows at the same location and split.

    A window over one athlete's races at one place, so the profile is built only once.
    """
    group = Window.partitionBy(*keys, "location", "split_index")
    # The mean is taken on decimals: exact, so it neither depends on the order in which
    # partitions are summed nor tips a rounding tie (155.5) either way.
    exact = F.avg(F.col("average_hr").cast("decimal(28,9)")).over(group)
    return rows.withColumn("mean_hr", exact.cast("double"))


def race_split_profile(activities: DataFrame, splits: DataFrame, keys: Sequence[str] = KEYS,
                       excluded_dates: Sequence[str] = EXCLUDED_DATES,
                       max_split: int = PROFILE_SPLITS) -> DataFrame:
    """Pace (s/km, rounded half to even; null at zero speed) and heart rate of each parkrun's
    first splits, with the athlete's rounded mean heart rate for that location and split."""
    rows = _with_location_mean(_profile_rows(activities, splits, keys, excluded_dates,
                                             max_split), keys)
    return rows.select(*keys, "id", "date", "location", "split_index", "split_time",
                       "average_hr",
                       round_half_even_int(F.col("mean_hr")).alias("total_average_hr"))


def location_split_hr_mean(activities: DataFrame, splits: DataFrame, keys: Sequence[str] = KEYS,
                           excluded_dates: Sequence[str] = EXCLUDED_DATES) -> DataFrame:
    """The unrounded location-and-split mean heart rate on every race-split row."""
    rows = _with_location_mean(_profile_rows(activities, splits, keys, excluded_dates,
                                             PROFILE_SPLITS), keys)
    return rows.select(*keys, "id", "location", "split_index", "mean_hr")


def race_pace_summary(activities: DataFrame, splits: DataFrame, keys: Sequence[str] = KEYS,
                      excluded_dates: Sequence[str] = EXCLUDED_DATES) -> DataFrame:
    """Per parkrun: number of profile splits, mean split pace and mean heart rate."""
    rows = _profile_rows(activities, splits, keys, excluded_dates, PROFILE_SPLITS)
    return (rows.groupBy(*keys, "id", "date", "location")
            .agg(F.count("*").alias("n_splits"),
                 F.avg("split_time").alias("mean_split_time"),
                 F.avg("average_hr").alias("mean_hr")))


def heart_rate_profile(activities: DataFrame, splits: DataFrame, keys: Sequence[str] = KEYS,
                       excluded_dates: Sequence[str] = EXCLUDED_DATES,
                       baseline_hr: float = BASELINE_HR, profile: DataFrame | None = None) -> DataFrame:
    """Each parkrun's heart rate by split against the athlete's location mean, with a
    resting baseline added as split 0. ``profile`` is the ``race_split_profile`` of the same
    input, for callers that have it already."""
    prof = race_split_profile(activities, splits, keys, excluded_dates) if profile is None else profile
    # The profile is built once: each race's first split row (a window over at most
    # ``PROFILE_SPLITS`` rows of one race) also emits the race's baseline row.
    first = F.row_number().over(Window.partitionBy(*keys, "id").orderBy("split_index")) == 1
    flagged = prof.select(*keys, "id", "date", "location", "split_index", "average_hr",
                          "total_average_hr", first.alias("_first"))
    rows = flagged.select(
        "*", F.explode(F.when(F.col("_first"), F.array(F.lit(True), F.lit(False)))
                       .otherwise(F.array(F.lit(False)))).alias("_base"))
    base = F.col("_base")
    return rows.select(
        *keys, "id", "date", "location",
        F.when(base, F.lit(0)).otherwise(F.col("split_index")).alias("split_index"),
        F.when(base, F.lit(baseline_hr)).otherwise(F.col("average_hr")).alias("event_hr"),
        F.when(base, F.lit(baseline_hr))
        .otherwise(F.col("total_average_hr").cast("double")).alias("location_hr"))


def pace_distribution(activities: DataFrame, splits: DataFrame, keys: Sequence[str] = KEYS,
                      excluded_dates: Sequence[str] = EXCLUDED_DATES,
                      bandwidth: float = DENSITY_BANDWIDTH,
                      grid: tuple[int, int] = PACE_GRID) -> DataFrame:
    """Gaussian kernel density of split pace per athlete, location and split, on every
    whole pace of ``grid``.

    Samples are first counted per distinct pace, then dealt out by group. The densities are
    columns of one row per group and become rows only as they are returned: the grid's points,
    many times as many as the groups, are never grouped, sorted or shuffled.
    """
    rows = _profile_rows(activities, splits, keys, excluded_dates, PROFILE_SPLITS)
    group = [*keys, "location", "split_index"]
    samples = (rows.filter(F.col("split_time").isNotNull())
               .groupBy(*group, "split_time").agg(F.count("*").alias("_c")).repartition(*group))
    norm = 1.0 / (bandwidth * math.sqrt(2 * math.pi))
    paces = range(grid[0], grid[1] + 1)

    def kernel(pace: int) -> Column:
        away = F.lit(float(pace)) - F.col("split_time")
        return F.exp(-(away * away) / (2 * bandwidth ** 2)) * norm

    sums = samples.groupBy(*group).agg(
        F.sum("_c").alias("_n"), *[F.sum(F.col("_c") * kernel(p)).alias(f"_d{p}") for p in paces])
    points = sums.select(*group, "_n", F.posexplode(F.array(*[f"_d{p}" for p in paces])).alias("_i", "_d"))
    return points.select(*group, (F.col("_i") + grid[0]).alias("pace"), (F.col("_d") / F.col("_n")).alias("density"))


def density_at_event(activities: DataFrame, splits: DataFrame, keys: Sequence[str] = KEYS,
                     excluded_dates: Sequence[str] = EXCLUDED_DATES) -> DataFrame:
    """Where each parkrun split's pace falls on its location-and-split density; null when
    the pace is unknown or off the grid."""
    prof = race_split_profile(activities, splits, keys, excluded_dates)
    dens = pace_distribution(activities, splits, keys, excluded_dates)
    group = [*keys, "location", "split_index"]
    dens = dens.select(*[F.col(c).alias(f"_d_{c}") for c in group],
                       F.col("pace").alias("_d_pace"), "density")
    cond = [F.col(c) == F.col(f"_d_{c}") for c in group] + [F.col("split_time") == F.col("_d_pace")]
    joined = prof.join(dens, cond, "left")
    return joined.select(*keys, "id", "location", "split_index", "split_time", "density")


def _progression(activities: DataFrame, keys: Sequence[str],
                 excluded_dates: Sequence[str]) -> DataFrame:
    races = parkruns(activities, keys, excluded_dates).select(
        *keys, "id", "timestamp", "location", "chip_time", "position")
    return running_position_and_prior_min(
        races, [*keys, "location"], ["timestamp", "id"], "chip_time",
        chunk=F.to_date("timestamp"))


def best_time_progression(activities: DataFrame, keys: Sequence[str] = KEYS,
                          excluded_dates: Sequence[str] = EXCLUDED_DATES) -> DataFrame:
    """Each parkrun's margin against the athlete's previous best at the location, in race
    order: positive for a new best, 0 for the first race there."""
    prog = _progression(activities, keys, excluded_dates)
    return prog.select(
        *keys, "location", "n", "id", date_text("timestamp").alias("date"),
        format_minutes_seconds(F.col("chip_time")).alias("chip_time"), "position",
        (F.coalesce(F.col("prior_min"), F.col("chip_time")) - F.col("chip_time"))
        .alias("time_diff"))


def prior_best(activities: DataFrame, keys: Sequence[str] = KEYS,
               excluded_dates: Sequence[str] = EXCLUDED_DATES) -> DataFrame:
    """Best chip time at the same location before each parkrun; null for the first."""
    prog = _progression(activities, keys, excluded_dates)
    return prog.select(*keys, "location", "id", "chip_time",
                       F.col("prior_min").alias("prior_best"))


def parkrun_pace_trend(activities: DataFrame, keys: Sequence[str] = KEYS,
                       previous: int = PACE_TREND_RACES,
                       excluded_dates: Sequence[str] = ()) -> DataFrame:
    """Each parkrun's chip pace (s/km; null at zero distance) against the mean chip pace of
    the athlete's ``previous`` parkruns before it at the same location (fewer at first;
    null with none). ``pace_change`` below 0 means faster than of late.

    Race order comes from the skew-split running position; each race then meets its
    predecessors through an equi-join on (athlete, location, position), so a location
    holding most of one athlete's races is spread over tasks by position instead of
    being windowed in one task.
    """
    races = parkruns(activities, keys, excluded_dates).select(
        *keys, "id", "timestamp", "location", "chip_time", "distance")
    ranked = running_position_and_prior_min(
        races, [*keys, "location"], ["timestamp", "id"], "chip_time",
        chunk=F.to_date("timestamp"))
    paced = ranked.select(*keys, "location", "n", "id", "timestamp",
                          F.try_divide(F.col("chip_time").cast("double"), F.col("distance"))
                          .alias("chip_pace"))
    group = [*keys, "location"]
    later = (paced.select(*group, "n", "chip_pace",
                          F.explode(F.sequence(F.lit(1), F.lit(previous))).alias("_k"))
             .select(*group, (F.col("n") + F.col("_k")).alias("n"), "chip_pace"))
    window_means = later.groupBy(*group, "n").agg(
        F.avg("chip_pace").alias("prev_mean_pace"), F.count("*").alias("n_previous"))
    joined = paced.join(window_means, [*group, "n"], "left")
    return joined.select(
        *keys, "location", "n", "id", date_text("timestamp").alias("date"), "chip_pace",
        "prev_mean_pace", F.coalesce(F.col("n_previous"), F.lit(0)).cast("bigint")
        .alias("n_previous"),
        (F.col("chip_pace") - F.col("prev_mean_pace")).alias("pace_change"))


def event_number(activities: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Number each athlete's parkruns at a location in time order (ties by id)."""
    prog = _progression(activities, keys, excluded_dates=())
    return prog.select(*keys, "location", "id", "n")


def yearly_bests(activities: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Fastest parkrun chip time per athlete, calendar year and location, as ``M:SS``."""
    races = activities.filter(F.col("event_type") == PARKRUN)
    return (races.groupBy(*keys, F.year("timestamp").cast("int").alias("year"), "location")
            .agg(F.min("chip_time").alias("_best"))
            .select(*keys, "year", "location",
                    format_minutes_seconds(F.col("_best")).alias("best_time")))


def race_calendar(activities: DataFrame, keys: Sequence[str] = KEYS,
                  excluded_dates: Sequence[str] = EXCLUDED_DATES,
                  after_year: int = CUTOFF_YEAR) -> DataFrame:
    """Parkrun dates per athlete and location after the cutoff year, the latest flagged."""
    races = (parkruns(activities, keys, excluded_dates)
             .filter(F.year("timestamp") > after_year)
             .select(*keys, "location", "id", F.to_date("timestamp").alias("_d")))
    latest = races.groupBy(*keys, "location").agg(F.max("_d").alias("_latest"))
    return (races.join(latest, [*keys, "location"], "inner")
            .select(*keys, "location", "id", F.date_format("_d", "yyyy-MM-dd").alias("date"),
                    (F.col("_d") == F.col("_latest")).alias("is_latest")))


def podium_class(activities: DataFrame) -> DataFrame:
    """Podium class of each stored parkrun: 1st, 2nd, 3rd, Other, or null without a place."""
    races = distinct_activities(activities.filter(F.col("event_type") == PARKRUN),
                                "athlete_id", "position")
    pos = F.col("position")
    podium = F.when(pos >= 4, "Other")
    for place in sorted(PODIUM, reverse=True):
        podium = F.when(pos == place, PODIUM[place]).otherwise(podium)
    return races.select("id", "athlete_id", "position", podium.alias("podium"))


def label_hr_bands(splits: DataFrame, edges: Sequence[float] = HEART_RATE_EDGES) -> DataFrame:
    """Heart-rate zone of each stored split; a heart rate of 0 (not recorded) gets none."""
    sp = distinct_on(splits.select("activity_id", "split_index", "average_hr"),
                     ["activity_id", "split_index"])
    hr = F.col("average_hr")
    return sp.select("activity_id", "split_index", "average_hr",
                     F.when(hr != 0, rising_band(hr, edges)).alias("hr_zone"))


def label_pace_bands(splits: DataFrame, edges: Sequence[float] = PACE_EDGES) -> DataFrame:
    """Pace (s/km, unrounded) and pace zone of each stored split; none at zero speed."""
    sp = distinct_on(splits.select("activity_id", "split_index", "average_speed"),
                     ["activity_id", "split_index"])
    pace = pace_seconds_per_km(F.col("average_speed"))
    return sp.select("activity_id", "split_index", pace.alias("pace"),
                     falling_band(pace, edges).alias("pace_zone"))


def race_split_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_split_profile(tables.activities(spark, tables_dir), tables.splits(spark, tables_dir))


def location_split_hr_mean_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_split_hr_mean(tables.activities(spark, tables_dir),
                                  tables.splits(spark, tables_dir))


def race_pace_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_pace_summary(tables.activities(spark, tables_dir), tables.splits(spark, tables_dir))


def heart_rate_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heart_rate_profile(tables.activities(spark, tables_dir),
                              tables.splits(spark, tables_dir))


def pace_distribution_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pace_distribution(tables.activities(spark, tables_dir), tables.splits(spark, tables_dir))


def density_at_event_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return density_at_event(tables.activities(spark, tables_dir), tables.splits(spark, tables_dir))


def best_time_progression_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_time_progression(tables.activities(spark, tables_dir))


def prior_best_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prior_best(tables.activities(spark, tables_dir))


def event_number_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_number(tables.activities(spark, tables_dir))


def yearly_bests_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_bests(tables.activities(spark, tables_dir))


def race_calendar_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return race_calendar(tables.activities(spark, tables_dir))


def podium_class_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return podium_class(tables.activities(spark, tables_dir))


def label_hr_bands_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_hr_bands(tables.splits(spark, tables_dir))


def label_pace_bands_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_pace_bands(tables.splits(spark, tables_dir))


def parkrun_pace_trend_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parkrun_pace_trend(tables.activities(spark, tables_dir))
