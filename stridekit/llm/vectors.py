"""What the searches over vectors share: usable rows, pairing of blocks, and merging of results.

Queries meet candidates in cells. Every candidate is dealt to one block of its list by the hash
of its id, and every query goes to all blocks of the lists it searches, so a cell holds a
bounded part of both sides however many vectors a list has or how many are equal.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of each side that meet in one task.
BLOCK_CANDIDATES, BLOCK_QUERIES = 4_096, 65_536
#: Queries of a cell that are searched at once, which bounds a task's memory.
QUERY_SLICE = 2_048


def usable(vectors: DataFrame) -> DataFrame:
    """The rows (vec_id, vector as doubles) whose vector is not empty and has finite components
    only."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
            .where((F.size("vector") > 0) & F.forall("vector", finite)))


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as a matrix with a row for each."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def kth_largest(scores: np.ndarray, k: int) -> np.ndarray:
    """Each row's k-th largest score, or minus infinity if it has fewer."""
    if scores.shape[1] < k:
        return np.full(len(scores), -np.inf)
    return np.partition(scores, -k, axis=1)[:, -k]


def keep_best(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k highest scores, ties to the smaller id."""
    order = np.lexsort((vec_id, -score, query))
    ranked = query[order]
    first = np.searchsorted(ranked, ranked)
    return order[np.arange(len(order)) - first < k]


def search_cells(candidates: DataFrame, queries: DataFrame, sizes: dict[int, int], query_count: int,
                 search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``search`` on each cell of candidates (list, vec_id, vector) and queries (lists,
    vec_id, vector), given the number of candidates in each list."""
    blocks = F.create_map(*[F.lit(x) for pair in sizes.items()
                            for x in (pair[0], -(-pair[1] // BLOCK_CANDIDATES))])
    groups = max(1, -(-query_count // BLOCK_QUERIES))
    left = (candidates
            .withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks[F.col("list")]).cast("int"))
            .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    right = (queries
             .withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
             .withColumn("list", F.explode("lists")).drop("lists")
             .where(blocks[F.col("list")].isNotNull())
             .withColumn("block", F.explode(F.sequence(F.lit(0), blocks[F.col("list")] - 1))))
    cell = ("list", "block", "group")

    def in_slices(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        return pa.concat_tables([search(candidates, queries.slice(at, QUERY_SLICE))
                                 for at in range(0, max(len(queries), 1), QUERY_SLICE)])

    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(in_slices, schema)


def best_overall(found: DataFrame, k: int) -> DataFrame:
    """Rank each query's results from all cells (query_id, vec_id, score) and keep k."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
