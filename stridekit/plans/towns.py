"""The nearest known town for starts that the geocoder has no town for.

Places are points on a sphere in three dimensions, where neither poles nor the date line are special,
and are dealt to cubes of several sizes. A start looks for the smallest size at which a town lies in
its own or a touching cube. The nearest town is then within the next size's own and touching cubes, so
only towns in these are compared, however many there are elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.operators.enrich import MISSING, extract_locality
from stridekit.plans.ingest import geocode_coverage
from stridekit.sources import tables

EARTH_METRES = 6_371_000.0
# Widths of the cubes in earth radii, 25 km at first. A town in a touching cube is at most 2 x sqrt(3)
# widths away, which is less than the next width. The last cubes hold the whole sphere.
WIDTHS = tuple(0.004 * 4 ** n for n in range(6))


def _located(places: DataFrame) -> DataFrame:
    """Places with possible coordinates, and their points on the unit sphere."""
    lat, lng = F.radians("lat"), F.radians("lng")
    return places.where(F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180)).withColumn(
        "point", F.array(F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)))


def _cubes(around: int) -> Column:
    """The cubes of every size that hold ``point``, and those up to ``around`` cubes away."""
    steps = [F.lit(n) for n in range(-around, around + 1)]
    moves = F.array(*[F.array(x, y, z) for x in steps for y in steps for z in steps])

    def of_size(n: int, width: float) -> Column:
        own = F.transform("point", lambda at: F.floor(at / width))
        return F.transform(moves, lambda move: F.struct(
            F.lit(n).alias("size"), F.zip_with(own, move, lambda at, by: at + by).alias("cube")))

    return F.flatten(F.array(*[of_size(n, width) for n, width in enumerate(WIDTHS)]))


def great_circle_metres(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    half = (F.pow(F.sin(F.radians(other_lat - lat) / 2), 2)
            + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(F.radians(other_lng - lng) / 2), 2))
    return 2 * EARTH_METRES * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearest_town(raw: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Starts of landed activities without a town, each with the nearest known town and its distance
    in whole metres (ties: the first name). Without any known town there are no rows."""
    known = extract_locality(geocodes).where(F.col("location") != MISSING)
    towns = _located(known).select("location", F.col("lat").alias("town_lat"), F.col("lng").alias("town_lng"),
                                   F.inline(_cubes(0)))
    starts = _located(geocode_coverage(raw, geocodes).where(F.col("location") == MISSING))
    near = starts.select("lat", "lng", "n_activities", F.inline(_cubes(1)))
    place = ["lat", "lng", "n_activities"]
    first = near.join(towns.select("size", "cube").distinct(), ["size", "cube"], "left_semi").groupBy(*place).agg(
        F.least(F.min("size") + 1, F.lit(len(WIDTHS) - 1)).alias("size"))
    metres = F.round(great_circle_metres(F.col("lat"), F.col("lng"), F.col("town_lat"), F.col("town_lng"))).cast("long")
    return near.join(first, [*place, "size"]).join(towns, ["size", "cube"]).groupBy(*place).agg(
        F.min(F.struct(metres.alias("distance_m"), "location")).alias("nearest")).select(
        *place, "nearest.location", "nearest.distance_m")


def nearest_town_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest_town(tables.raw_activities(spark, tables_dir), tables.raw_geocodes(spark, tables_dir))
