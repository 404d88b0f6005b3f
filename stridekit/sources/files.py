"""Folder helpers that work on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridekit.session import scratch_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the Hadoop file system of the session (so
    it works for HDFS and object stores as well as local folders)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def stage(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder below the checkpoint root and read it back.

    Later steps then read fixed files rather than recomputing the plan, which cuts the
    lineage (a lost executor re-reads the staged files) and lets a job append to a table
    that the staged rows were computed from.
    """
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
