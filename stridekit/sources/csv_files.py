"""CSV files: the load log and the activity snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridekit import schemas
from stridekit.operators.dedupe import distinct_activities

LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Snapshot layout: header line, columns in alphabetical order, CRLF line ends and start
# times as day/month/year hours:minutes.
SNAPSHOT_TIME_FORMAT = "dd/MM/yyyy HH:mm"
SNAPSHOT_LINE_END = "\r\n"


def read_run_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """The load log from CSV with a header: wall-clock load time and runs added."""
    return (spark.read.schema(schemas.RUN_LOG)
            .option("header", True)
            .option("timestampNTZFormat", LOG_TIME_FORMAT)
            .option("mode", "FAILFAST")
            .csv(path))


def write_run_log_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    (df.select("timestamp", "activities_added")
     .write.mode(mode).option("header", True)
     .option("timestampNTZFormat", LOG_TIME_FORMAT).csv(path))


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of the CSV files under ``path``."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path).columns


def append_csv_by_header(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Append ``rows`` to the CSV files under ``path`` in the existing header's column
    order. Fields the rows lack are written blank; a field the header lacks is an error
    and nothing is written."""
    header = csv_header(spark, path)
    extra = [c for c in rows.columns if c not in header]
    if extra:
        raise ValueError(f"fields not in the CSV header {header}: {extra}")
    out = []
    for name in header:
        if name in rows.columns:
            col = F.col(name)
            dtype = rows.schema[name].dataType
            if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
                col = F.date_format(col, LOG_TIME_FORMAT)
            out.append(col.cast("string").alias(name))
        else:
            out.append(F.lit(None).cast("string").alias(name))
    rows.select(*out).write.mode("append").option("header", True).csv(path)


def read_csv_as_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).option("header", True).csv(path)


SNAPSHOT_COLUMNS = sorted(schemas.ACTIVITY_COLUMNS)


def write_activity_snapshot(activities: DataFrame, path: str) -> None:
    """Write stored activities (copies once) as a CSV snapshot folder: a header in every
    part file, columns in alphabetical order, CRLF line ends, UTF-8 text and start
    times to the minute. Blanks around a text are part of it."""
    acts = distinct_activities(activities)
    cols = [F.date_format("timestamp", SNAPSHOT_TIME_FORMAT).alias(c) if c == "timestamp"
            else F.col(c) for c in SNAPSHOT_COLUMNS]
    (acts.select(*cols).write.mode("errorifexists")
     .option("header", True).option("lineSep", SNAPSHOT_LINE_END)
     .option("encoding", "UTF-8").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def read_activity_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A snapshot read back with every column as text."""
    return read_csv_as_text(spark, path, SNAPSHOT_COLUMNS)
