"""The activity load as a Structured Streaming query over landed JSON-lines files.

The stream's checkpoint tracks which files were read, so a run that started before the last
load but landed after it is still picked up (no time cursor), and no row is dropped for
arriving late (no event-time watermark).

Each micro-batch writes folders named after its epoch:

- ``versions/epoch=N``  each id's latest payload among those read, and the run it describes
  (null when it is not a loadable run)
- ``splits/epoch=N``, ``zones/epoch=N``  the rows of the lap and zone responses among what it read
- ``quarantine/epoch=N``  payloads and unreadable lines set aside, with reasons

An epoch replayed after a failure overwrites its own folders, so a restart adds no duplicates.
Readers take each id's version with the greatest arrival time and join it to its laps and zones, so
the outcome does not depend on how the files are cut into micro-batches, nor on whether a run or its
responses land first. Every landed file is read once.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stridekit import schemas
from stridekit.functions.calendar import week_start
from stridekit.operators import enrich as E
from stridekit.operators import payloads as P
from stridekit.operators.dedupe import distinct_activities
from stridekit.plans.load import TableStore, without_stored_keys
from stridekit.sources import tables
from stridekit.sources.files import path_exists
from stridekit.sources.json_lines import CORRUPT, typed, written_schema

RUN = "Run"
UNREADABLE = "unreadable"
# Each kind of child rows: where their responses land, the stored table, and how to get the rows.
CHILDREN = {"splits": ("raw_laps", "activity_splits", P.normalize_laps),
            "zones": ("raw_zones", "activity_zones", P.unpivot_zones)}


@dataclass(frozen=True)
class StreamOutput:
    """Folders written by the streaming load."""

    root: str

    def path(self, table: str, epoch: int | None = None) -> str:
        base = os.path.join(self.root, table)
        return base if epoch is None else os.path.join(base, f"epoch={epoch}")


def described_runs(payloads: DataFrame, geocodes: DataFrame) -> DataFrame:
    """(id, version, run): the payload to compare versions by, arrival time first, and the
    enriched run, null when the payload is not a valid ``Run``."""
    rest = [c for c in payloads.columns if c not in ("id", "landed_at")]
    versions = payloads.withColumn("version", F.struct("landed_at", *rest))
    runs = P.normalize_activities(versions).filter(F.col("type") == RUN)
    enriched = E.apply_title_rules(E.join_locality(runs, geocodes)).select(
        "id", F.struct(*schemas.ACTIVITY_COLUMNS).alias("run"))
    return versions.select("id", "version").join(enriched, "id", "left")


def new_versions(raw: DataFrame, stored: DataFrame, geocodes: DataFrame) -> DataFrame:
    """``described_runs`` of each id's latest payload in ``raw``, without ids that are in ``stored``.

    Describing runs uses the payloads twice, so stored ids are removed after it: their table is read once."""
    described = described_runs(P.latest_payloads(raw).drop("versions"), geocodes)
    return without_stored_keys(described, stored, ["id"], raw.select("id").distinct(), raw.count())


def set_aside(lines: DataFrame) -> DataFrame:
    """Invalid payloads and unreadable lines, each once, with the reason."""
    invalid = P.quarantine_invalid_payloads(lines.filter(F.col(CORRUPT).isNull()))
    unreadable = lines.filter(F.col(CORRUPT).isNotNull()).select(
        "id", "landed_at", "start_date_local", F.lit(UNREADABLE).alias("reason"),
        F.col(CORRUPT).alias("line"))
    return invalid.withColumn("line", F.lit(None).cast("string")).unionByName(unreadable).distinct()


def micro_batch_writer(batch_dir: str, store: TableStore, out: StreamOutput):
    """The ``foreachBatch`` function: every write goes to the epoch's own folders. Of earlier data it
    only reads which ids are stored, and the geocodes."""
    def process(read: DataFrame, epoch: int) -> None:
        spark = read.sparkSession
        read = read.persist()
        try:
            lines = typed(read.where("activity is not null").select("activity.*"), schemas.RAW_ACTIVITY)
            set_aside(lines).write.mode("overwrite").parquet(out.path("quarantine", epoch))
            new_versions(lines.filter(F.col(CORRUPT).isNull()).drop(CORRUPT), store.read(spark, "activities"),
                         tables.raw_geocodes(spark, batch_dir)).write.mode("overwrite").parquet(
                out.path("versions", epoch))
            for table, (source, _, to_rows) in CHILDREN.items():
                to_rows(read.where(f"{source} is not null").select(f"{source}.*")).write.mode(
                    "overwrite").parquet(out.path(table, epoch))
        finally:
            read.unpersist()

    return process


def current_runs(spark: SparkSession, out: StreamOutput) -> DataFrame:
    """The run of each id's latest version, for ids whose latest version is a loadable run."""
    if not path_exists(spark, out.path("versions")):
        return spark.createDataFrame([], schemas.ACTIVITY)
    latest = spark.read.parquet(out.path("versions")).groupBy("id").agg(F.max(F.struct("version", "run")).alias("latest"))
    return latest.filter("latest.run is not null").select("latest.run.*")


def current_children(spark: SparkSession, out: StreamOutput, table: str) -> DataFrame:
    """The split (``splits``) or zone (``zones``) rows of the stream's current runs."""
    name = CHILDREN[table][1]
    columns = tables.STORED_SCHEMAS[name]
    if not path_exists(spark, out.path(table)):
        return spark.createDataFrame([], columns)
    runs = current_runs(spark, out).select(F.col("id").alias("activity_id"), "athlete_id")
    return (spark.read.parquet(out.path(table)).join(runs, "activity_id").select(*columns.fieldNames())
            .dropDuplicates(schemas.TABLE_KEYS[name]))


def current_weekly(spark: SparkSession, out: StreamOutput, store: TableStore) -> DataFrame:
    """Distance and number of runs per athlete and week over the stored and streamed runs."""
    columns = ["id", "athlete_id", "timestamp", "distance"]
    stored = distinct_activities(store.read(spark, "activities"), *columns)
    runs = stored.select(*columns).unionByName(current_runs(spark, out).select(*columns))
    return (runs.groupBy("athlete_id", week_start("timestamp").alias("week"))
            .agg(F.sum("distance").alias("total_distance"), F.count("*").alias("n_runs")))


def start_streaming_load(spark: SparkSession, landing_dir: str, batch_dir: str, store: TableStore,
                         out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the load over JSON-lines files landing in ``landing_dir``.

    ``batch_dir`` is the folder where lap, zone and geocode responses land as tables (folders of
    files, which must exist); lap and zone responses are read as streams too, so late ones need no new activity. Ids
    already in ``store`` are not written again. With ``available_now`` the query reads everything
    landed so far in bounded micro-batches and stops; otherwise it keeps running and picks up
    files as they land.
    """
    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    lines = (spark.readStream.schema(written_schema(schemas.RAW_ACTIVITY)).options(**limit)
             .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT).json(landing_dir))
    landed = lines.select(F.struct("*").alias("activity"))
    for source, _, _ in CHILDREN.values():
        responses = (spark.readStream.schema(tables.STORED_SCHEMAS[source]).options(**limit)
                     .parquet(tables.table_path(batch_dir, source)))
        landed = landed.unionByName(responses.select(F.struct("*").alias(source)), allowMissingColumns=True)
    writer = (landed.writeStream.foreachBatch(micro_batch_writer(batch_dir, store, StreamOutput(out_dir)))
              .option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
