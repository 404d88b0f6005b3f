"""Running position and running minimum within ordered groups, split for skew.

A plain window puts a whole group in one task. When one athlete and location holds a large
share of all rows, that task holds them all. Here the order is cut into chunks (days):

1. per group and chunk, count the rows and take the minimum (partial aggregation);
2. a small window over the chunk summaries gives each chunk the number of earlier rows
   and the minimum before it;
3. a window partitioned by group *and* chunk finishes the job inside each chunk.

Every row lands in a task with at most one chunk of its group, and the results equal a
single ordered pass over the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_position_and_prior_min(df: DataFrame, group: Sequence[str], order: Sequence[str],
                                   value: str, chunk: Column) -> DataFrame:
    """Add ``n`` (1-based position in ``order`` within ``group``) and ``prior_min`` (lowest
    ``value`` of strictly earlier rows, null for the first row).

    ``chunk`` must be non-decreasing in ``order`` (for example the date of a timestamp
    ordered first), so every row of an earlier chunk comes earlier in the order.
    """
    group = list(group)
    staged = df.withColumn("_chunk", chunk)
    summary = staged.groupBy(*group, "_chunk").agg(F.count("*").alias("_c"),
                                                   F.min(value).alias("_m"))
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = summary.select(*group, "_chunk",
                             F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset"),
                             F.min("_m").over(before).alias("_min_before"))
    joined = staged.join(offsets, [*group, "_chunk"], "inner")
    inner = Window.partitionBy(*group, "_chunk").orderBy(*order)
    earlier = inner.rowsBetween(Window.unboundedPreceding, -1)
    return (joined
            .withColumn("n", (F.col("_offset") + F.row_number().over(inner)).cast("int"))
            .withColumn("prior_min", F.least(F.col("_min_before"), F.min(value).over(earlier)))
            .drop("_chunk", "_offset", "_min_before"))


def merged_intervals(df: DataFrame, group: Sequence[str], start: str, end: str, gap: Column,
                     chunk: Column) -> DataFrame:
    """Add ``merged_start``, the start of the merged interval that a row's interval belongs to.

    Within ``group``, intervals belong together if one starts less than ``gap`` after another has
    ended, directly or through further ones; none may end before it starts. ``chunk`` must not
    fall as ``start`` rises. A chunk needs to know only the latest end and the latest opening
    before it, so a group is never in one task.
    """
    group = list(group)
    days = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn("_chunk", chunk)

    def with_earlier(rows: DataFrame, value: str) -> DataFrame:
        latest = rows.groupBy(*group, "_chunk").agg(F.max(value).alias("_latest"))
        return rows.join(latest.select(*group, "_chunk", F.max("_latest").over(days).alias("_earlier")),
                         [*group, "_chunk"])

    within = Window.partitionBy(*group, "_chunk").orderBy(start)
    before, so_far = (within.rowsBetween(Window.unboundedPreceding, n) for n in (-1, 0))
    prior_end = F.greatest("_earlier", F.max(end).over(before))
    opens = prior_end.isNull() | (F.col(start) >= prior_end + gap)
    opened = with_earlier(rows, end).withColumn("_opened", F.when(opens, F.col(start))).drop("_earlier")
    return (with_earlier(opened, "_opened")
            .withColumn("merged_start", F.coalesce(F.max("_opened").over(so_far), "_earlier"))
            .drop("_chunk", "_opened", "_earlier"))
