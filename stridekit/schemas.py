"""Explicit schemas of the raw payloads and the stored tables.

Nothing is inferred: readers use these schemas so that a malformed file cannot change a
column's type, and writers cast to them so appends stay compatible.
"""

from __future__ import annotations

from pyspark.sql import types as T

LAP = T.StructType([
    T.StructField("split", T.IntegerType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("elapsed_time", T.LongType()),
    T.StructField("total_elevation_gain", T.DoubleType()),
    T.StructField("average_speed", T.DoubleType()),
    T.StructField("max_speed", T.DoubleType()),
    T.StructField("average_heartrate", T.DoubleType()),
    T.StructField("max_heartrate", T.DoubleType()),
    T.StructField("average_cadence", T.DoubleType()),
])

ZONE_DISTRIBUTION = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("distribution_buckets", T.ArrayType(T.StructType([
        T.StructField("time", T.DoubleType()),
    ]))),
])

ADDRESS_COMPONENT = T.StructType([
    T.StructField("short_name", T.StringType()),
    T.StructField("types", T.ArrayType(T.StringType())),
])

# Activity payload as delivered by the activity API, plus the athlete and arrival time.
RAW_ACTIVITY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("athlete_id", T.LongType()),
    T.StructField("start_date_local", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("elapsed_time", T.LongType()),
    T.StructField("start_latlng", T.ArrayType(T.DoubleType())),
    T.StructField("total_elevation_gain", T.DoubleType()),
    T.StructField("average_speed", T.DoubleType()),
    T.StructField("max_speed", T.DoubleType()),
    T.StructField("average_heartrate", T.DoubleType()),
    T.StructField("max_heartrate", T.DoubleType()),
    T.StructField("average_cadence", T.DoubleType()),
    T.StructField("kudos_count", T.LongType()),
    T.StructField("suffer_score", T.DoubleType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

RAW_LAPS = T.StructType([
    T.StructField("activity_id", T.LongType()),
    T.StructField("laps", T.ArrayType(LAP)),
])

RAW_ZONES = T.StructType([
    T.StructField("activity_id", T.LongType()),
    T.StructField("zones", T.ArrayType(ZONE_DISTRIBUTION)),
])

RAW_GEOCODE = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("address_components", T.ArrayType(ADDRESS_COMPONENT)),
    ]))),
])

# Stored tables, in clean units (km, s, km/h, bpm); 0 stands for "not recorded".
ACTIVITY = T.StructType([
    T.StructField("athlete_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("time", T.LongType()),
    T.StructField("elevation_gain", T.DoubleType()),
    T.StructField("average_speed", T.DoubleType()),
    T.StructField("max_speed", T.DoubleType()),
    T.StructField("average_hr", T.DoubleType()),
    T.StructField("max_hr", T.DoubleType()),
    T.StructField("average_cadence", T.DoubleType()),
    T.StructField("kudos", T.LongType()),
    T.StructField("suffer_score", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("run_type", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("chip_time", T.LongType()),
])

SPLIT = T.StructType([
    T.StructField("activity_id", T.LongType()),
    T.StructField("athlete_id", T.LongType()),
    T.StructField("split_index", T.IntegerType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("time", T.LongType()),
    T.StructField("elevation_gain", T.DoubleType()),
    T.StructField("average_speed", T.DoubleType()),
    T.StructField("max_speed", T.DoubleType()),
    T.StructField("average_hr", T.DoubleType()),
    T.StructField("max_hr", T.DoubleType()),
    T.StructField("average_cadence", T.DoubleType()),
])

ZONE = T.StructType([
    T.StructField("activity_id", T.LongType()),
    T.StructField("athlete_id", T.LongType()),
    T.StructField("zone_type", T.StringType()),
    T.StructField("zone_index", T.IntegerType()),
    T.StructField("time", T.LongType()),
])

RUN_LOG = T.StructType([
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("activities_added", T.LongType()),
])

ACTIVITY_COLUMNS = [f.name for f in ACTIVITY.fields]
SPLIT_COLUMNS = [f.name for f in SPLIT.fields]
ZONE_COLUMNS = [f.name for f in ZONE.fields]

# Natural key of each stored table; rows equal on the key are copies of one record.
TABLE_KEYS = {
    "activities": ["id"],
    "activity_splits": ["activity_id", "split_index"],
    "activity_zones": ["activity_id", "zone_type", "zone_index"],
}
