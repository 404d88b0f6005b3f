import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stridekit import schemas
from stridekit.functions.calendar import parse_wall_clock
from stridekit.sources import csv_files


def test_append_csv_rejects_unknown_field(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="stridekit-csv-"), "log")
    log = spark.createDataFrame([(dt.datetime(2026, 10, 1, 6), 3)], schemas.RUN_LOG)
    csv_files.write_run_log_csv(log, folder)
    with pytest.raises(ValueError):
        csv_files.append_csv_by_header(
            spark, folder, spark.createDataFrame([(1, "x")], "activities_added long, note string"))
    csv_files.append_csv_by_header(spark, folder, spark.createDataFrame([(7,)], "activities_added long"))
    rows = csv_files.read_csv_as_text(spark, folder, ["timestamp", "activities_added"]).collect()
    assert sorted((r.timestamp or "", r.activities_added) for r in rows) == [
        ("", "7"), ("2026-10-01 06:00:00", "3")]


def test_snapshot_keeps_blanks_around_a_text(spark, sf0001):
    folder = os.path.join(tempfile.mkdtemp(prefix="stridekit-csv-"), "snapshot")
    one = spark.read.parquet(os.path.join(sf0001, "activities.parquet")).limit(1)
    csv_files.write_activity_snapshot(one.withColumn("location", F.lit("  SOUTHWICK ")), folder)
    row, stored = csv_files.read_activity_snapshot(spark, folder).first(), one.first()
    assert row.location == "  SOUTHWICK " and row.id == str(stored.id)
    assert row.timestamp == stored.timestamp.strftime("%d/%m/%Y %H:%M")


def test_start_time_with_a_line_break_is_invalid(spark):
    texts = spark.createDataFrame([("2026-10-03T07:12:09Z",), ("2026-10-03T07:12:09Z\n",)], "t string")
    assert [r[0] is None for r in texts.select(parse_wall_clock("t")).collect()] == [False, True]
