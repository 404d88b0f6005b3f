"""Planning a load from a landed batch: what is current, valid, new, late or already stored.

Everything here only reads. The jobs in ``stridekit.plans.load`` and
``stridekit.streaming`` write the results.

The load cursor is the time of the latest logged load. It is used as a scalar subquery,
evaluated once and inlined into the filter, so no join is needed to compare against it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.functions.calendar import parse_wall_clock
from stridekit.operators import enrich as E
from stridekit.operators import payloads as P
from stridekit.operators.dedupe import distinct_children, to_pick_rows
from stridekit.schemas import ACTIVITY_COLUMNS
from stridekit.sources import tables
from stridekit.sources.files import stage

RUN = "Run"


def latest_cursor(run_log: DataFrame) -> DataFrame:
    """One row: the latest logged load time (null for an empty log)."""
    return run_log.agg(F.max("timestamp").alias("cursor"))


def cursor_value(run_log: DataFrame) -> Column:
    return latest_cursor(run_log).scalar()


def filter_after_cursor(raw: DataFrame, run_log: DataFrame) -> DataFrame:
    """Payload rows whose start lies strictly after the cursor (all parsed rows when the
    log is empty); unparseable starts are dropped, repeated rows kept."""
    cursor = cursor_value(run_log)
    start = parse_wall_clock(F.col("start_date_local"))
    staged = raw.select("id", "landed_at", start.alias("start"))
    return staged.filter(F.col("start").isNotNull() &
                         (cursor.isNull() | (F.col("start") > cursor)))


def current_valid(raw: DataFrame) -> DataFrame:
    """Each id's latest payload, normalised, if it passes the required-field test."""
    return P.normalize_activities(P.latest_payloads(raw))


def enrich_current(raw: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Current valid payloads of every sport, enriched."""
    return E.enrich_activities(current_valid(raw), geocodes)


def current_runs(raw: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Current valid payloads of type exactly ``Run``, enriched, type dropped."""
    return E.keep_runs(enrich_current(raw, geocodes), RUN)


def _not_stored(df: DataFrame, activities: DataFrame) -> DataFrame:
    return df.join(activities.select("id"), "id", "left_anti").select(*df.columns)


def runs_after_cursor(raw: DataFrame, geocodes: DataFrame, run_log: DataFrame) -> DataFrame:
    """Current valid runs starting strictly after the cursor (all of them for an empty
    log), whether stored or not."""
    cursor = cursor_value(run_log)
    runs = current_runs(raw, geocodes)
    return runs.filter(cursor.isNull() | (F.col("timestamp") > cursor)).select(*ACTIVITY_COLUMNS)


def runs_up_to_cursor(raw: DataFrame, geocodes: DataFrame, run_log: DataFrame) -> DataFrame:
    """Current valid runs starting at or before the cursor, whether stored or not."""
    cursor = cursor_value(run_log)
    runs = current_runs(raw, geocodes)
    return runs.filter(F.col("timestamp") <= cursor).select(*ACTIVITY_COLUMNS)


def new_runs(raw: DataFrame, geocodes: DataFrame, run_log: DataFrame,
             activities: DataFrame) -> DataFrame:
    """Runs a time-cursor load adds: current valid runs starting after the cursor whose id
    is not stored yet."""
    return _not_stored(runs_after_cursor(raw, geocodes, run_log), activities)


def late_uploads(raw: DataFrame, geocodes: DataFrame, run_log: DataFrame,
                 activities: DataFrame) -> DataFrame:
    """Runs the time cursor misses: started at or before it, not stored yet."""
    return _not_stored(runs_up_to_cursor(raw, geocodes, run_log), activities)


def unstored_runs(raw: DataFrame, geocodes: DataFrame, activities: DataFrame) -> DataFrame:
    """Every current valid run whose id is not stored, whatever its start time."""
    return _not_stored(current_runs(raw, geocodes), activities).select(*ACTIVITY_COLUMNS)


def batch_count(new: DataFrame) -> DataFrame:
    """One row: how many runs a load adds, and whether the load is skipped."""
    return new.agg(F.count("*").alias("n_new")).select(
        "n_new", (F.col("n_new") == 0).alias("skipped"))


def append_run_log(run_log: DataFrame, new: DataFrame, run_time) -> DataFrame:
    """The log after a load: earlier rows plus (run_time, count) when runs were added."""
    entry = (batch_count(new).filter(F.col("n_new") > 0)
             .select(F.lit(run_time).cast("timestamp_ntz").alias("timestamp"),
                     F.col("n_new").alias("activities_added")))
    return run_log.select("timestamp", "activities_added").unionByName(entry)


def children_of_batch(ids: DataFrame, raw_laps: DataFrame, raw_zones: DataFrame) -> DataFrame:
    """Lap and zone responses of the given run ids with their item counts."""
    laps = (raw_laps.join(ids, F.col("activity_id") == ids.id, "left_semi")
            .dropDuplicates(["activity_id"])
            .select(F.lit("laps").alias("source"), "activity_id",
                    P.lap_count(F.col("laps")).alias("n_items")))
    zones = (raw_zones.join(ids, F.col("activity_id") == ids.id, "left_semi")
             .dropDuplicates(["activity_id"])
             .select(F.lit("zones").alias("source"), "activity_id",
                     P.bucket_count(F.col("zones")).alias("n_items")))
    return laps.unionByName(zones)


def upserted(activities: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per id: that of ``runs`` where it has the id, else the stored row (copies removed).
    ``runs`` is read twice, so it should be staged."""
    stored = activities.select(*ACTIVITY_COLUMNS).join(runs.select("id"), "id", "left_anti")
    return (stored.dropDuplicates(["id"]).select(*ACTIVITY_COLUMNS)
            .unionByName(runs.select(*ACTIVITY_COLUMNS)))


def merge_activities(activities: DataFrame, raw: DataFrame, geocodes: DataFrame) -> DataFrame:
    """The stored activities upserted with the batch's current valid runs."""
    return upserted(activities, current_runs(raw, geocodes))


QUALITY_METRICS = ("payload_rows", "distinct_ids", "exact_copies", "edited_ids", "invalid",
                   "not_run", "already_stored", "late", "loadable")


def load_quality_report(raw: DataFrame, run_log: DataFrame, activities: DataFrame) -> DataFrame:
    """Counts that describe a landed batch, one row per metric."""
    cursor = cursor_value(run_log)
    payload_rows = raw.agg(F.count("*")).scalar()
    latest = P.with_validation(P.latest_payloads(raw))
    stored = activities.select("id").dropDuplicates(["id"]).withColumn("_stored", F.lit(True))
    flagged = latest.join(stored, "id", "left")
    valid = F.col("_reason").isNull()
    run = valid & (F.col("type") == RUN)
    is_stored = F.col("_stored").isNotNull()
    new = run & ~is_stored

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    stats = flagged.agg(
        F.count("*").alias("distinct_ids"),
        F.sum("versions").alias("_distinct_rows"),
        n(F.col("versions") >= 2).alias("edited_ids"),
        n(~valid).alias("invalid"),
        n(valid & (F.col("type") != RUN)).alias("not_run"),
        n(run & is_stored).alias("already_stored"),
        n(new & (F.col("_start") <= cursor)).alias("late"),
        n(new & (cursor.isNull() | (F.col("_start") > cursor))).alias("loadable"),
    ).select(
        payload_rows.alias("payload_rows"), "distinct_ids",
        (payload_rows - F.coalesce(F.col("_distinct_rows"), F.lit(0))).alias("exact_copies"),
        "edited_ids", "invalid", "not_run", "already_stored", "late", "loadable")
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("n"))
                      for m in QUALITY_METRICS])
    return stats.select(F.inline(cells))


def geocode_coverage(raw: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Start coordinates used by landed payloads, how many ids use each, and whether the
    geocoder cache covers it."""
    lat, lng = E.start_coordinates("start_latlng")
    coords = (raw.select("id", lat.alias("lat"), lng.alias("lng"))
              .filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
              .groupBy("lat", "lng").agg(F.countDistinct("id").alias("n_activities")))
    loc = E.extract_locality(geocodes).select(
        F.col("lat").alias("_g_lat"), F.col("lng").alias("_g_lng"), "location")
    joined = coords.join(loc, (F.col("lat") == F.col("_g_lat")) & (F.col("lng") == F.col("_g_lng")),
                         "left")
    return joined.select("lat", "lng", "n_activities",
                         F.col("_g_lat").isNotNull().alias("geocoded"),
                         F.coalesce(F.col("location"), F.lit(E.MISSING)).alias("location"))


def duplicate_activity_audit(activities: DataFrame) -> DataFrame:
    """Stored ids inserted more than once, with their copy count."""
    return (activities.groupBy("id")
            .agg(F.first("athlete_id").alias("athlete_id"), F.count("*").alias("copies"))
            .filter(F.col("copies") >= 2))


def orphan_child_rows(activities: DataFrame, splits: DataFrame, zones: DataFrame) -> DataFrame:
    """Stored split and zone rows whose parent activity is not stored, per parent id.

    The parents are looked up first, one id for each; only rows of missing ones are then grouped."""
    ids = activities.select(F.col("id").alias("activity_id"))

    def orphans(df: DataFrame, table: str, source: str) -> DataFrame:
        missing = stage(df.sparkSession, df.select("activity_id").distinct()
                        .join(ids.hint("merge"), "activity_id", "left_anti")
                        .withColumnRenamed("activity_id", "_missing"), f"orphan-{source}")
        rows = df.join(to_pick_rows(missing), F.col("activity_id").eqNullSafe(F.col("_missing")), "left_semi")
        return (distinct_children(rows, table).groupBy("activity_id").agg(F.count("*").alias("n_rows"))
                .select(F.lit(source).alias("source"), "activity_id", "n_rows"))

    return (orphans(splits.select("activity_id", "split_index"), "activity_splits", "splits")
            .unionByName(orphans(zones.select("activity_id", "zone_type", "zone_index"),
                                 "activity_zones", "zones")))


# ---- runners over a data folder -------------------------------------------------------

def _batch(spark: SparkSession, d: str):
    return (tables.raw_activities(spark, d), tables.raw_geocodes(spark, d),
            tables.run_log(spark, d), tables.activities(spark, d))


def normalize_activities_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.normalize_activities(tables.raw_activities(spark, tables_dir))


def quarantine_invalid_payloads_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.quarantine_invalid_payloads(tables.raw_activities(spark, tables_dir))


def latest_payload_version_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.latest_payload_version(tables.raw_activities(spark, tables_dir))


def normalize_laps_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.normalize_laps(tables.raw_laps(spark, tables_dir))


def unpivot_zones_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.unpivot_zones(tables.raw_zones(spark, tables_dir))


def extract_locality_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.extract_locality(tables.raw_geocodes(spark, tables_dir))


def join_locality_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tables.raw_activities(spark, tables_dir)
    located = E.join_locality(raw, tables.raw_geocodes(spark, tables_dir), "start_latlng")
    return located.select("id", "landed_at", "location")


def geocode_coverage_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geocode_coverage(tables.raw_activities(spark, tables_dir),
                            tables.raw_geocodes(spark, tables_dir))


def _titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.apply_title_rules(current_valid(tables.raw_activities(spark, tables_dir)))


def classify_run_type_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _titles(spark, tables_dir).select("id", "run_type")


def extract_position_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _titles(spark, tables_dir).select("id", "position")


def extract_chip_time_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _titles(spark, tables_dir).select("id", "chip_time")


def classify_event_type_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _titles(spark, tables_dir).select("id", "event_type")


def enrich_activities_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_current(tables.raw_activities(spark, tables_dir),
                          tables.raw_geocodes(spark, tables_dir))


def keep_runs_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_runs(tables.raw_activities(spark, tables_dir),
                        tables.raw_geocodes(spark, tables_dir))


def latest_cursor_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_cursor(tables.run_log(spark, tables_dir))


def filter_after_cursor_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_after_cursor(tables.raw_activities(spark, tables_dir),
                               tables.run_log(spark, tables_dir))


def batch_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_count(new_runs(*_batch(spark, tables_dir)))


# Default time written to the log by a load run from the command line or a report.
DEFAULT_RUN_TIME = "2026-12-31 23:59:59"


def append_run_log_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw, geo, log, acts = _batch(spark, tables_dir)
    return append_run_log(log, new_runs(raw, geo, log, acts), DEFAULT_RUN_TIME)


def children_of_batch_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = new_runs(*_batch(spark, tables_dir)).select("id")
    return children_of_batch(ids, tables.raw_laps(spark, tables_dir),
                             tables.raw_zones(spark, tables_dir))


def merge_activities_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_activities(tables.activities(spark, tables_dir),
                            tables.raw_activities(spark, tables_dir),
                            tables.raw_geocodes(spark, tables_dir))


def load_quality_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_quality_report(tables.raw_activities(spark, tables_dir),
                               tables.run_log(spark, tables_dir),
                               tables.activities(spark, tables_dir))


def duplicate_activity_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_activity_audit(tables.activities(spark, tables_dir))


def orphan_child_rows_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_child_rows(tables.activities(spark, tables_dir),
                             tables.splits(spark, tables_dir), tables.zones(spark, tables_dir))


def new_runs_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_runs(*_batch(spark, tables_dir))


def late_uploads_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_uploads(*_batch(spark, tables_dir))


def unstored_runs_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unstored_runs(tables.raw_activities(spark, tables_dir),
                         tables.raw_geocodes(spark, tables_dir),
                         tables.activities(spark, tables_dir))
