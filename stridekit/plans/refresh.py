"""The scheduled dashboard job: load the landed batch, then rebuild every report table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.operators.dedupe import to_pick_rows
from stridekit.plans import load, races, run_mix, training, trends, zones
from stridekit.sources import tables
from stridekit.sources.files import stage

# Report tables rebuilt on every refresh, each from (activities, splits, zones).
Report = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]
REPORTS: dict[str, Report] = {
    "weekly_distance_trend": lambda a, s, z: trends.weekly_distance_trend(a),
    "weighted_moving_averages": lambda a, s, z: trends.weighted_moving_averages(a),
    "monthly_run_mix": lambda a, s, z: run_mix.monthly_run_mix(a),
    "series_endpoints": lambda a, s, z: run_mix.series_endpoints(a),
    "weekday_matrix": lambda a, s, z: run_mix.weekday_matrix(a),
    "rolling_zone_share": lambda a, s, z: zones.rolling_zone_share(a, z),
    "running_zone_time": lambda a, s, z: zones.running_zone_time(a, z),
    "race_split_profile": lambda a, s, z: races.race_split_profile(a, s),
    "best_time_progression": lambda a, s, z: races.best_time_progression(a),
    "yearly_bests": lambda a, s, z: races.yearly_bests(a),
    "race_calendar": lambda a, s, z: races.race_calendar(a),
    "pace_distribution": lambda a, s, z: races.pace_distribution(a, s),
    "density_at_event": lambda a, s, z: races.density_at_event(a, s),
    "heart_rate_profile": lambda a, s, z: races.heart_rate_profile(a, s),
    "zone_time_by_run_type": lambda a, s, z: zones.zone_time_by_run_type(a, z),
    "parkrun_pace_trend": lambda a, s, z: races.parkrun_pace_trend(a),
    "weekly_load_ratio": lambda a, s, z: training.weekly_load_ratio(a),
    "best_efforts": lambda a, s, z: training.best_efforts(a, s),
}


def refresh_reports(spark: SparkSession, store: load.TableStore, reports_dir: str) -> DataFrame:
    """Rebuild every report table under ``reports_dir`` from the store and return one row
    per report with the number of rows written.

    Each report reads the stored tables directly: its own map-side distinct drops copies
    after column pruning, so it moves only the columns it needs, and no full copy of the
    activities is written per refresh.
    """
    acts = store.read(spark, "activities")
    splits = store.read(spark, "activity_splits")
    zone_rows = store.read(spark, "activity_zones")
    summary = []
    for name, build in REPORTS.items():
        path = tables.table_path(reports_dir, name)
        build(acts, splits, zone_rows).write.mode("overwrite").parquet(path)
        summary.append(spark.read.parquet(path).agg(F.count("*").alias("rows"))
                       .select(F.lit(name).alias("report"), "rows"))
    out = summary[0]
    for s in summary[1:]:
        out = out.unionByName(s)
    return out


def dashboard_refresh(spark: SparkSession, batch: load.Batch, store: load.TableStore,
                      reports_dir: str, run_time: str | None = None) -> DataFrame:
    """Load the batch into the store, then rebuild all report tables for all athletes."""
    load.incremental_load(spark, batch, store, run_time)
    return refresh_reports(spark, store, reports_dir)


# Reports that are kept up to date athlete by athlete.
BY_ATHLETE = ("weekly_distance_trend", "monthly_run_mix", "rolling_zone_share", "race_split_profile",
              "best_time_progression", "yearly_bests", "weekday_matrix", "race_calendar", "pace_distribution",
              "heart_rate_profile")
# Those of them that read only parkruns and their splits, and the columns that they read.
ON_PARKRUNS = ("race_split_profile", "best_time_progression", "yearly_bests", "race_calendar", "pace_distribution",
               "heart_rate_profile")
PARKRUN_COLUMNS = ("id", "athlete_id", "timestamp", "event_type", "location", "chip_time", "position")
PARKRUN_SPLIT_COLUMNS = ("activity_id", "split_index", "average_speed", "average_hr")
# Folders that a report's athletes are dealt to; only those with touched athletes are rewritten.
FOLDERS = 64
REFRESHED = "refreshed_loads"


def _stored(spark: SparkSession, store: load.TableStore) -> list[DataFrame]:
    return [store.read(spark, name) for name in ("activities", "activity_splits", "activity_zones")]


def _with_folder(report: DataFrame) -> DataFrame:
    return report.withColumn("folder", F.pmod(F.xxhash64("athlete_id"), F.lit(FOLDERS)).cast("int"))


def _note_loads(spark: SparkSession, store: load.TableStore, reports_dir: str) -> None:
    """Remember up to which load the reports are current."""
    last = store.read(spark, load.JOURNAL).agg(F.max("timestamp").alias("timestamp"))
    last.write.mode("append").parquet(tables.table_path(reports_dir, REFRESHED))


def parkruns_with_splits(spark: SparkSession, activities: DataFrame, splits: DataFrame) -> list[DataFrame]:
    """The parkruns and their splits, staged. They are a small part of both tables, so the reports
    on them needn't each read all runs."""
    parkruns = stage(spark, activities.where(F.col("event_type") == races.PARKRUN).select(*PARKRUN_COLUMNS), "parkruns")
    ids = to_pick_rows(parkruns.select(F.col("id").alias("activity_id")))
    return [parkruns, stage(spark, splits.select(*PARKRUN_SPLIT_COLUMNS).join(ids, "activity_id", "left_semi"),
                            "parkrun-splits")]


def _report(name: str, stored: list[DataFrame], parkruns: list[DataFrame], profile: DataFrame | None) -> DataFrame:
    """A ``BY_ATHLETE`` report, ready to be written. ``profile`` is the ``race_split_profile`` once it is computed."""
    if name == "heart_rate_profile":
        return _with_folder(races.heart_rate_profile(*parkruns, profile=profile))
    return _with_folder(REPORTS[name](*(parkruns if name in ON_PARKRUNS else stored[:2]), stored[2]))


def write_reports_by_athlete(spark: SparkSession, store: load.TableStore, reports_dir: str) -> None:
    """Write the ``BY_ATHLETE`` reports for all athletes, ready for ``refresh_touched_athletes``."""
    stored, profile = _stored(spark, store), None
    parkruns = parkruns_with_splits(spark, *stored[:2])
    for name in BY_ATHLETE:
        path = tables.table_path(reports_dir, name)
        _report(name, stored, parkruns, profile).write.mode("overwrite").partitionBy("folder").parquet(path)
        if name == "race_split_profile":
            profile = spark.read.parquet(path)
    _note_loads(spark, store, reports_dir)


def touched_athletes(spark: SparkSession, store: load.TableStore, reports_dir: str) -> DataFrame:
    """Athletes with runs that were loaded since the reports were last brought up to date."""
    last = spark.read.parquet(tables.table_path(reports_dir, REFRESHED)).agg(F.max("timestamp")).scalar()
    new = store.read(spark, load.JOURNAL).where(last.isNull() | (F.col("timestamp") > last)).select("id")
    return store.read(spark, "activities").join(new, "id", "left_semi").select("athlete_id").distinct()


def refresh_touched_athletes(spark: SparkSession, batch: load.Batch, store: load.TableStore, reports_dir: str,
                             run_time: str | None = None) -> DataFrame:
    """Load the batch, then recompute the reports of the athletes whose runs it added, and no others.

    Returns each report's number of rows per touched athlete before and after. The athletes come from
    the journal of loads, so if the job stops half-way, running it again finishes all reports.
    """
    load.incremental_load(spark, batch, store, run_time)
    touched = stage(spark, touched_athletes(spark, store, reports_dir), "touched-athletes")
    changes, profile = [], None
    if not touched.isEmpty():
        inputs = [df.join(touched, "athlete_id", "left_semi") for df in _stored(spark, store)]
        parkruns = parkruns_with_splits(spark, *inputs[:2])
        folders = [r.folder for r in _with_folder(touched).select("folder").distinct().collect()]
        for name in BY_ATHLETE:
            path = tables.table_path(reports_dir, name)
            before = spark.read.parquet(path).where(F.col("folder").isin(folders))
            new = _report(name, inputs, parkruns, profile)
            rows = stage(spark, before.join(touched, "athlete_id", "left_anti").withColumn("is_new", F.lit(False))
                         .unionByName(new.withColumn("is_new", F.lit(True))), f"refresh-{name}")
            if name == "race_split_profile":
                profile = rows.where("is_new")
            counts = [df.groupBy("athlete_id").agg(F.count("*").alias(column)) for df, column in
                      ((before, "rows_before"), (rows.where("is_new"), "rows_after"))]
            changes.append(stage(spark, touched.join(counts[0], "athlete_id", "left").join(
                counts[1], "athlete_id", "left").select(F.lit(name).alias("report"), "athlete_id", *[
                    F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_before", "rows_after")]), "refresh-counts"))
            rows.drop("is_new").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "folder").parquet(path)
        _note_loads(spark, store, reports_dir)
    result = spark.createDataFrame([], "report string, athlete_id bigint, rows_before bigint, rows_after bigint")
    for rows in changes:
        result = result.unionByName(rows)
    return result
