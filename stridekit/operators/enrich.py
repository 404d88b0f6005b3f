"""Enriching current payloads: postal town, run type, race place, chip time, event type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridekit.functions import titles
from stridekit.schemas import ACTIVITY_COLUMNS

POSTAL_TOWN = "postal_town"
MISSING = "missing"

ENRICHED_COLUMNS = ["athlete_id", "id", "type", *ACTIVITY_COLUMNS[2:]]


def extract_locality(geocodes: DataFrame) -> DataFrame:
    """Postal town per geocoded coordinate: among the first result's components whose first
    type is ``postal_town``, the last one's short name; ``missing`` without one."""
    g = geocodes.dropDuplicates(["lat", "lng"])
    components = F.get(F.col("results"), 0).getField("address_components")
    towns = F.filter(components, lambda c: F.get(c.getField("types"), 0) == POSTAL_TOWN)
    last = F.try_element_at(towns, F.lit(-1))
    location = F.when(last.isNotNull(), last.getField("short_name")).otherwise(F.lit(MISSING))
    return g.select("lat", "lng", location.alias("location"))


def start_coordinates(latlng_col: str) -> tuple:
    """(lat, lng) from a two-element coordinate list; nulls otherwise."""
    ll = F.col(latlng_col)
    two = F.size(ll) == 2
    return F.when(two, F.get(ll, 0)), F.when(two, F.get(ll, 1))


def join_locality(df: DataFrame, geocodes: DataFrame, latlng_col: str = "latlng") -> DataFrame:
    """Add ``location`` from the exactly equal geocoded coordinate, ``missing`` when the
    payload has no coordinate or the coordinate was never geocoded.

    The geocode side holds one row per coordinate, so the left join never multiplies
    rows. Adaptive execution broadcasts it at runtime while it is small and falls back to
    a shuffle join as the cache grows.
    """
    lat, lng = start_coordinates(latlng_col)
    loc = extract_locality(geocodes).select(F.col("lat").alias("_g_lat"),
                                            F.col("lng").alias("_g_lng"),
                                            F.col("location").alias("_g_location"))
    staged = df.withColumn("_lat", lat).withColumn("_lng", lng)
    joined = staged.join(loc, (F.col("_lat") == F.col("_g_lat")) &
                         (F.col("_lng") == F.col("_g_lng")), "left")
    return (joined.withColumn("location", F.coalesce(F.col("_g_location"), F.lit(MISSING)))
            .drop("_lat", "_lng", "_g_lat", "_g_lng", "_g_location"))


def apply_title_rules(df: DataFrame,
                      rules: titles.RunTypeRules = titles.DEFAULT_RUN_TYPE_RULES) -> DataFrame:
    """Add run type, position, chip time and event type from ``name``, ``distance`` and
    ``time``. The race tag is extracted once per row and reused."""
    tagged = df.withColumn("_tag", titles.race_tag(F.col("name")))
    with_parts = tagged.select(
        "*",
        titles.run_type_from_title(F.col("name"), F.col("distance"), rules).alias("run_type"),
        F.coalesce(titles.tag_place(F.col("_tag")), F.lit(0).cast("bigint")).alias("position"),
        F.coalesce(titles.hms_to_seconds(titles.tag_time_text(F.col("_tag"))), F.col("time"),
                   F.lit(0).cast("bigint")).alias("chip_time"),
    )
    return with_parts.withColumn(
        "event_type", titles.event_type_from(F.col("name"), F.col("run_type"),
                                             F.col("position"))).drop("_tag")


def enrich_activities(normalized: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Normalised payloads with location and title-derived fields added; coordinates,
    title and arrival time dropped; the sport type kept."""
    located = join_locality(normalized, geocodes)
    return apply_title_rules(located).select(*ENRICHED_COLUMNS)


def keep_runs(enriched: DataFrame, sport: str = "Run") -> DataFrame:
    """Only activities whose type is exactly ``sport`` (case-sensitive), type dropped."""
    return enriched.filter(F.col("type") == sport).select(*ACTIVITY_COLUMNS)
