"""From raw API payloads to typed rows in stored units.

Payloads arrive in metres and m/s with optional metrics often null. Normalising keeps one
row per input row, converts units, defaults absent metrics to 0 and sets aside rows
without a usable start time, title or sport type, recording why.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridekit.functions.calendar import parse_wall_clock

MS_TO_KMH = 3.6
M_PER_KM = 1000.0

# Reasons a payload is set aside, in the order they are tested.
MISSING_START, BAD_START, MISSING_NAME, MISSING_TYPE = (
    "missing_start", "bad_start", "missing_name", "missing_type")


def _zero(c: str, kind: str = "double") -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast(kind))


def invalid_reason(start: Column, parsed: Column, name: Column, sport: Column) -> Column:
    """First failed requirement of a payload, or null when it passes."""
    return (F.when(start.isNull(), MISSING_START)
            .when(parsed.isNull(), BAD_START)
            .when(name.isNull(), MISSING_NAME)
            .when(sport.isNull(), MISSING_TYPE))


def with_validation(raw: DataFrame) -> DataFrame:
    """Add the parsed start ``_start`` and the rejection ``_reason`` (null when valid)."""
    staged = raw.withColumn("_start", parse_wall_clock(F.col("start_date_local")))
    return staged.withColumn("_reason", invalid_reason(
        F.col("start_date_local"), F.col("_start"), F.col("name"), F.col("type")))


def normalize_activities(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Valid payloads as typed rows in stored units; one row per valid input row.
    ``carry`` names extra input columns passed through unchanged."""
    v = with_validation(raw).filter(F.col("_reason").isNull())
    suffer = F.col("suffer_score")
    return v.select(
        "id", "athlete_id", F.col("_start").alias("timestamp"), "name", "type",
        (_zero("distance") / M_PER_KM).alias("distance"),
        _zero("elapsed_time", "bigint").alias("time"),
        F.coalesce(F.col("start_latlng"), F.array().cast("array<double>")).alias("latlng"),
        _zero("total_elevation_gain").alias("elevation_gain"),
        (_zero("average_speed") * MS_TO_KMH).alias("average_speed"),
        (_zero("max_speed") * MS_TO_KMH).alias("max_speed"),
        _zero("average_heartrate").alias("average_hr"),
        _zero("max_heartrate").alias("max_hr"),
        _zero("average_cadence").alias("average_cadence"),
        _zero("kudos_count", "bigint").alias("kudos"),
        F.when(suffer.isNull() | (suffer == 0), F.lit(0).cast("bigint"))
         .otherwise(F.bround(suffer, 0).cast("bigint")).alias("suffer_score"),
        "landed_at", *carry,
    )


def quarantine_invalid_payloads(raw: DataFrame) -> DataFrame:
    """Payload rows a load must set aside, each with the first reason that applies."""
    return (with_validation(raw).filter(F.col("_reason").isNotNull())
            .select("id", "landed_at", "start_date_local", F.col("_reason").alias("reason")))


def latest_payloads(raw: DataFrame) -> DataFrame:
    """One current payload per id: the version with the greatest ``landed_at``, with
    ``versions`` counting the id's distinct payload rows.

    Differing versions that landed at the same moment are settled by comparing the
    remaining fields in column order (a present value beats a missing one), so reruns
    and replays always pick the same version.

    The whole-row distinct and the per-id pick are both partial aggregations, so repeated
    deliveries of one payload collapse in the map tasks before any shuffle, and an id
    with many versions sends one partial result per task rather than all its rows.
    """
    rest = [c for c in raw.columns if c not in ("id", "landed_at")]
    distinct = raw.dropDuplicates()
    return (distinct.groupBy("id")
            .agg(F.max(F.struct("landed_at", *rest)).alias("_p"),
                 F.count("*").alias("versions"))
            .select("id", *[F.col(f"_p.{c}").alias(c) for c in raw.columns if c != "id"],
                    "versions"))


def latest_payload_version(raw: DataFrame) -> DataFrame:
    """Current payload per id: arrival time, title as given, kudos and version count."""
    return latest_payloads(raw).select("id", "landed_at", "name", "kudos_count", "versions")


def normalize_laps(raw_laps: DataFrame) -> DataFrame:
    """One typed row per lap in stored units; laps without split number, distance or
    elapsed time are set aside. Repeated responses for an activity count once."""
    laps = (raw_laps.dropDuplicates(["activity_id"])
            .select("activity_id", F.explode("laps").alias("lap"))
            .select("activity_id", "lap.*"))
    kept = laps.filter(F.col("split").isNotNull() & F.col("distance").isNotNull() &
                       F.col("elapsed_time").isNotNull())
    return kept.select(
        "activity_id", F.col("split").alias("split_index"),
        (F.col("distance") / M_PER_KM).alias("distance"),
        F.col("elapsed_time").alias("time"),
        _zero("total_elevation_gain").alias("elevation_gain"),
        (_zero("average_speed") * MS_TO_KMH).alias("average_speed"),
        (_zero("max_speed") * MS_TO_KMH).alias("max_speed"),
        _zero("average_heartrate").alias("average_hr"),
        _zero("max_heartrate").alias("max_hr"),
        _zero("average_cadence").alias("average_cadence"),
    )


def unpivot_zones(raw_zones: DataFrame) -> DataFrame:
    """One row per bucket of each zone distribution: its type, its position from 1 and its
    seconds (rounded half to even, 0 when null). Zero-second buckets are kept."""
    dists = (raw_zones.dropDuplicates(["activity_id"])
             .select("activity_id", F.explode("zones").alias("d")))
    buckets = dists.select("activity_id", F.col("d.type").alias("zone_type"),
                           F.posexplode(F.col("d.distribution_buckets")).alias("pos", "b"))
    return buckets.select(
        "activity_id", "zone_type", (F.col("pos") + 1).cast("int").alias("zone_index"),
        F.coalesce(F.bround(F.col("b.time"), 0).cast("bigint"), F.lit(0).cast("bigint"))
        .alias("time"))


def lap_count(laps: Column) -> Column:
    return F.coalesce(F.size(laps), F.lit(0)).cast("bigint")


def bucket_count(zones: Column) -> Column:
    """Buckets summed over all distributions of a zone response."""
    return F.coalesce(F.aggregate(zones, F.lit(0).cast("bigint"),
                                  lambda acc, d: acc + F.coalesce(
                                      F.size(d.getField("distribution_buckets")), F.lit(0))),
                      F.lit(0).cast("bigint"))
