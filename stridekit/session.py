"""Spark session helpers shared by the jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins (runtime broadcast of
# small sides, skew-join splitting) and coalesces shuffle partitions after each stage.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "stridekit", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    On a cluster leave ``master`` unset so spark-submit decides it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context with
    ``SparkContext.setCheckpointDir``).

    Jobs write intermediate tables and streaming checkpoints below it, so the folder must
    be on storage every executor can reach (HDFS or an object store on a cluster). The
    setting is read from the session and never invented here: a folder on the local disk
    of the machine that happens to run the job would be invisible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder "
                         "(for example --conf spark.checkpoint.dir=hdfs:///tmp/stridekit)")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


_scratch_paths: list[str] = []


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"stridekit-{label}-{uuid.uuid4().hex[:12]}")
    _scratch_paths.append(path)
    return path


def remove_scratch(spark: SparkSession) -> None:
    """Delete the folders that this process got from ``scratch_path``. Call it when a job's results
    have been used: they may still be read from there."""
    while _scratch_paths:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_scratch_paths.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
