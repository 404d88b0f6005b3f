"""Training load and pacing reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridekit.functions.calendar import date_text
from stridekit.operators import series as S
from stridekit.operators.dedupe import distinct_activities, distinct_children
from stridekit.plans.trends import weekly_series
from stridekit.sources import tables

KEYS = S.DEFAULT_KEYS
# Weeks averaged by the rolling training load: this week and the three before it.
LOAD_WEEKS = 4
# Acute to chronic load: a week's distance against the mean of the four weeks before it;
# a ratio above 1.5 marks a sharp jump in volume.
CHRONIC_WEEKS = 4
SPIKE_RATIO = 1.5
# Best efforts: consecutive full splits (about a km each) for 1 km, 5 km, 10 km and a
# half marathon.
EFFORT_KMS = (1, 5, 10, 21)
# A lap counts as a full split when it covers at least this many km.
FULL_SPLIT_KM = 0.95


def weekly_training_load(activities: DataFrame, keys: Sequence[str] = KEYS,
                         weeks: int = LOAD_WEEKS) -> DataFrame:
    """Weekly sum of the training-load score (``suffer_score``) per athlete on the gap-filled
    calendar, with the mean of this week and the ``weeks - 1`` calendar weeks before it
    (fewer at the start of the calendar)."""
    acts = distinct_activities(activities, *keys, "timestamp", "suffer_score")
    totals = (S.with_period(acts, period=S.WEEK).groupBy(*keys, S.WEEK)
              .agg(F.sum("suffer_score").alias("training_load"), F.count("*").alias("n_runs")))
    dense = S.gap_fill(totals, keys, S.WEEK, ["training_load", "n_runs"])
    frame = S.trailing_frame(keys, S.WEEK, -(weeks - 1), 0)
    return dense.select(*keys, S.WEEK, "training_load", "n_runs",
                        F.avg("training_load").over(frame).alias("rolling_load"))


def weekly_load_ratio(activities: DataFrame, keys: Sequence[str] = KEYS,
                      chronic_weeks: int = CHRONIC_WEEKS,
                      spike_ratio: float = SPIKE_RATIO) -> DataFrame:
    """Each calendar week's distance (acute load) against the mean distance of the
    ``chronic_weeks`` calendar weeks before it (chronic load; fewer at the start of the
    calendar, null for the first week), with their ratio (null when the chronic load is
    0) and a flag for a ratio above ``spike_ratio``: a sharp jump in training volume."""
    series = weekly_series(activities, keys)
    frame = S.trailing_frame(keys, S.WEEK, -chronic_weeks, -1)
    chronic = F.avg("total_distance").over(frame)
    staged = series.select(*keys, S.WEEK, "total_distance", chronic.alias("chronic_distance"))
    ratio = F.when(F.col("chronic_distance") != 0,
                   F.col("total_distance") / F.col("chronic_distance"))
    return staged.select(*keys, S.WEEK, "total_distance", "chronic_distance",
                         ratio.alias("load_ratio"),
                         F.coalesce(ratio > spike_ratio, F.lit(False)).alias("spike"))


def best_efforts(activities: DataFrame, splits: DataFrame, keys: Sequence[str] = KEYS,
                 kms: Sequence[int] = EFFORT_KMS,
                 full_split_km: float = FULL_SPLIT_KM) -> DataFrame:
    """Each athlete's fastest time over ``k`` consecutive full splits of one stored run, for
    every ``k`` in ``kms`` (about 1 km, 5 km, 10 km and a half marathon), with the run,
    its date and the first split. Ties go to the earlier date, then the lower id and
    split. Runs without ``k`` consecutive full splits give no effort of that length.

    The sliding sums are windows over one run's laps. Their order also groups the laps by run,
    so each run's best is taken without sorting again, and only that joins the activities. The
    best per athlete is a ``min`` over structs, aggregated partially before its shuffle, so an
    athlete with a large share of all runs sends one candidate per length from each task.
    """
    sp = distinct_children(splits.filter(F.col("distance") >= full_split_km),
                           "activity_splits", "distance", "time")
    w = Window.partitionBy("activity_id").orderBy("split_index")
    bests = []
    for k in kms:
        frame = w.rowsBetween(0, k - 1)
        whole = ((F.count("*").over(frame) == k) &
                 (F.max("split_index").over(frame) - F.col("split_index") == k - 1))
        bests.append(F.when(whole, F.struct(F.sum("time").over(frame).alias("t"), "split_index",
                                            F.sum("distance").over(frame).alias("d"))).alias(f"_e{k}"))
    per_run = (sp.select("activity_id", *bests).groupBy("activity_id")
               .agg(*[F.min(f"_e{k}").alias(f"_e{k}") for k in kms]))
    cells = F.array(*[F.struct(F.lit(k).alias("km"), F.col(f"_e{k}").alias("e")) for k in kms])
    efforts = (per_run.select("activity_id", F.inline(cells)).filter(F.col("e").isNotNull())
               .select("activity_id", "km", "e.*"))
    acts = distinct_activities(activities, *keys, "timestamp")
    joined = efforts.join(acts, efforts.activity_id == acts.id, "inner")
    best = (joined.groupBy(*[acts[k] for k in keys], "km")
            .agg(F.min(F.struct(F.col("t"), date_text(acts.timestamp).alias("date"),
                                acts.id.alias("id"), F.col("split_index"), F.col("d")))
                 .alias("_b")))
    return best.select(*keys, F.col("km").cast("int"),
                       F.col("_b.t").cast("bigint").alias("best_time"),
                       F.col("_b.d").alias("distance"),
                       F.try_divide(F.col("_b.t").cast("double"), F.col("_b.d")).alias("pace"),
                       F.col("_b.id").alias("id"), F.col("_b.date").alias("date"),
                       F.col("_b.split_index").cast("int").alias("start_split"))


def split_pacing(activities: DataFrame, splits: DataFrame, keys: Sequence[str] = KEYS,
                 full_split_km: float = FULL_SPLIT_KM) -> DataFrame:
    """First-half against second-half pace (s/km) of each stored run with at least two full
    splits. With n full splits in split order, the first half is the first n div 2 and the
    second half the last n div 2 (the middle one of an odd count is in neither). A run whose
    second half is faster has a negative split.

    Copies are dropped by a map-side distinct first; the splits are then clustered by
    activity once, the ranking window and the per-run sums reuse that partitioning, and a
    window only ever holds the distinct laps of one run.
    """
    sp = distinct_children(splits.filter(F.col("distance") >= full_split_km),
                           "activity_splits", "distance", "time")
    w = Window.partitionBy("activity_id").orderBy("split_index")
    ranked = sp.select("activity_id", "distance", "time",
                       F.row_number().over(w).alias("_k"),
                       F.count("*").over(Window.partitionBy("activity_id")).alias("_n"))
    half = F.floor(F.col("_n") / 2)
    first = F.col("_k") <= half
    second = F.col("_k") > F.col("_n") - half

    def pace(cond):
        return (F.sum(F.when(cond, F.col("time"))) / F.sum(F.when(cond, F.col("distance"))))

    per_run = (ranked.filter(F.col("_n") >= 2).groupBy("activity_id")
               .agg(F.first("_n").alias("n_splits"),
                    pace(first).alias("first_half_pace"), pace(second).alias("second_half_pace")))
    acts = distinct_activities(activities, *keys, "timestamp")
    joined = per_run.join(acts, per_run.activity_id == acts.id, "inner")
    delta = F.col("second_half_pace") - F.col("first_half_pace")
    return joined.select(*[acts[k] for k in keys], acts.id, date_text(acts.timestamp).alias("date"),
                         F.col("n_splits").cast("bigint").alias("n_splits"),
                         "first_half_pace", "second_half_pace", delta.alias("split_delta"),
                         (delta < 0).alias("negative_split"))


def weekly_training_load_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_training_load(tables.activities(spark, tables_dir))


def split_pacing_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_pacing(tables.activities(spark, tables_dir), tables.splits(spark, tables_dir))


def weekly_load_ratio_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_load_ratio(tables.activities(spark, tables_dir))


def best_efforts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_efforts(tables.activities(spark, tables_dir), tables.splits(spark, tables_dir))
