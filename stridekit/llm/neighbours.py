"""Approximate nearest neighbours: inverted lists with an adaptive scan of dimensions.

Vectors are grouped into lists around centres, and a query searches the lists whose centres
are nearest. Within a list, distances are summed over blocks of randomly rotated coordinates.
After each block a hypothesis test asks whether the full distance could still be among the
query's nearest, given the part seen so far; candidates that fail are abandoned early.

Nearness is the inner product. One more coordinate makes all candidates equally long, which
turns the largest product into the smallest distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from stridekit.llm.common import read, staged
from stridekit.llm.vectors import best_overall, keep_best, kth_largest, matrix, search_cells, usable

#: Centres and the number of searched lists are fitted on at most so many vectors.
SAMPLE = 20_000
#: Recall that the number of searched lists is chosen for, on queries from the sample.
WANTED_RECALL, TRIAL_QUERIES = 0.97, 400
#: Coordinates in a block, and how many standard errors a partial distance may be too long.
BLOCK, ERRORS = 16, 2.1
STEP = 512


def equal_length(x: np.ndarray, longest: float) -> np.ndarray:
    """Append the coordinate that gives every row the length ``longest``."""
    rest = np.sqrt(np.maximum(longest ** 2 - np.einsum("ij,ij->i", x, x), 0))
    return np.hstack([x, rest[:, None]])


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b)[None]
            - 2 * a @ b.T)


def nearest_centres(x: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """Each row's n nearest centres, nearest first."""
    return np.argsort(squared_distances(x, centres), axis=1, kind="stable")[:, :n]


def nearest_centre(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Each row's nearest centre, the first of equally near ones."""
    return np.argmin(squared_distances(x, centres), axis=1)


def fit_centres(x: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """k-means on the different rows of ``x``."""
    rng = np.random.default_rng(5)
    x = np.unique(x, axis=0)
    centres = x[rng.choice(len(x), min(count, len(x)), replace=False)]
    for _ in range(rounds):
        member = nearest_centre(x, centres)
        size = np.bincount(member, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, member, x)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def lists_to_search(sample: np.ndarray, longest: float, centres: np.ndarray, k: int) -> int:
    """The fewest lists in which sample queries find ``WANTED_RECALL`` of their k neighbours."""
    x = equal_length(sample, longest)
    products = sample[:TRIAL_QUERIES] @ sample.T
    best = np.argsort(-products, axis=1, kind="stable")[:, :k]
    member = nearest_centre(x, centres)
    queries = np.hstack([sample[:TRIAL_QUERIES], np.zeros((len(products), 1))])
    order = nearest_centres(queries, centres, len(centres))
    place = np.argsort(order, axis=1)
    needed = np.sort(place[np.arange(len(best))[:, None], member[best]].ravel())
    return int(needed[min(len(needed) - 1, int(WANTED_RECALL * len(needed)))]) + 1


def adaptive_scan(candidates: tuple[np.ndarray, np.ndarray], queries: tuple[np.ndarray, np.ndarray],
                  rotation: np.ndarray, longest: float, k: int) -> tuple[np.ndarray, ...]:
    """Query ids, candidate ids and inner products of each query's nearest k in one list."""
    query_ids, q = queries
    ids, x = candidates
    turned_x = equal_length(x, longest) @ rotation
    turned_q = np.hstack([q, np.zeros((len(q), 1))]) @ rotation
    size = turned_x.shape[1]
    radius = np.full(len(q), np.inf)
    best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    for at in range(0, len(x), STEP):
        step = slice(at, at + STEP)
        row, column = np.nonzero(np.ones((len(q), len(ids[step])), bool))
        seen = np.zeros(len(row))
        for first in range(0, size, BLOCK):
            # While many pairs are left, one matrix product costs less than gathering their vectors.
            if len(row) > len(q) * len(ids[step]) // 4:
                part = squared_distances(turned_q[:, first:first + BLOCK],
                                         turned_x[step, first:first + BLOCK])[row, column]
            else:
                part = np.square(turned_q[row, first:first + BLOCK]
                                 - turned_x[step][column, first:first + BLOCK]).sum(axis=1)
            seen = seen + part
            done = min(first + BLOCK, size)
            allowed = 1.0 if done == size else (1 + ERRORS / done ** 0.5) ** 2 * done / size
            near = seen <= radius[row] * allowed * (1 + 1e-9) + 1e-12
            if at == 0 and done == size and len(ids[step]) > k + 1:
                full = seen.reshape(len(q), -1)
                near = (full <= -kth_largest(-full, k + 1)[:, None] * (1 + 1e-9) + 1e-9).ravel()
            row, column, seen = row[near], column[near], seen[near]
        found = ids[step][column]
        other = query_ids[row] != found
        row, column, found = row[other], column[other], found[other]
        score = np.einsum("ij,ij->i", q[row], x[step][column])
        both = [np.concatenate(pair) for pair in zip(best, (row, found, score))]
        kept = keep_best(*both, k)
        best = tuple(part[kept] for part in both)
        count = np.bincount(best[0], minlength=len(q))
        full = np.flatnonzero(count == k)
        worst = best[2][np.cumsum(count)[full] - 1]
        radius[full] = (np.einsum("ij,ij->i", q[full], q[full]) + longest ** 2 - 2 * worst)
    return query_ids[best[0]], best[1], best[2]


def nearest_neighbours(candidates: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """About the ``k`` candidates with the largest inner products for each query.

    Both tables have vec_id and embedding; a query's own id is no candidate for it. Returns
    query_id, rank from 1, vec_id and the exact product as score, nearest first and equal scores
    in the order of vec_id. Null, empty and zero vectors and those with null or non-finite
    components take no part. Every candidate is indexed; only the centres, and the number of
    lists to search, come from a sample of ``SAMPLE`` vectors. A query whose lists hold too few
    vectors for k neighbours goes on to further ones.
    """
    nonzero = F.exists("vector", lambda x: x != 0)
    left, right = staged(usable(candidates).where(nonzero)), usable(queries).where(nonzero)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    count, longest = left.agg(F.count("*"), F.max(norm)).first()
    query_count = right.count()
    schema = "query_id long, vec_id long, score double"
    if not count or not query_count:
        return left.sparkSession.createDataFrame([], schema.replace("vec_id", "rank int, vec_id"))
    sample = matrix(left.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector")
                    .toArrow()["vector"])
    centres = fit_centres(equal_length(sample, longest), max(1, round(count ** 0.5 / 4)))
    searched = lists_to_search(sample, longest, centres, k)
    rotation = np.linalg.qr(np.random.default_rng(3).normal(size=(centres.shape[1],) * 2))[0]

    @F.arrow_udf(IntegerType())
    def own_list(vectors: pa.Array) -> pa.Array:
        x = equal_length(matrix(pa.chunked_array([vectors])), longest)
        return pa.array(nearest_centre(x, centres).astype(np.int32))

    listed = staged(left.withColumn("list", own_list("vector")))
    sizes = {r.list: r["count"] for r in listed.groupBy("list").count().collect()}
    held = np.array([sizes.get(n, 0) for n in range(len(centres))])

    @F.arrow_udf(ArrayType(IntegerType()))
    def near_lists(vectors: pa.Array) -> pa.Array:
        x = matrix(pa.chunked_array([vectors]))
        order = nearest_centres(np.hstack([x, np.zeros((len(x), 1))]), centres, len(centres))
        # The query itself may be one of the vectors.
        filled = 1 + (np.cumsum(held[order], axis=1) < k + 1).sum(axis=1)
        return pa.array([lists[:n] for lists, n in zip(order.astype(np.int32),
                                                       np.maximum(filled, searched))],
                        pa.list_(pa.int32()))

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        sides = [(t["vec_id"].to_numpy(),
                  matrix(t["vector"]) if len(t) else np.empty((0, len(rotation) - 1)))
                 for t in (candidates, queries)]
        found = adaptive_scan(*sides, rotation, longest, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    return best_overall(search_cells(listed, right.withColumn("lists", near_lists("vector")),
                                     sizes, query_count, search, schema), k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    vectors = read(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
