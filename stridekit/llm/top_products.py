"""Exact search for the largest inner products.

Candidates are processed by descending length, in bands: all queries search the longest vectors first,
and then go only to those bands whose lengths, times their own, can still beat their k-th best score.
For the rest, vectors are rotated
onto the principal axes of the collection, so that the first few coordinates hold most of the
product; these are multiplied first, and the Cauchy-Schwarz bound on the remaining ones tells
which pairs are still worth an exact product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.common import read, staged
from stridekit.llm.vectors import (BLOCK_CANDIDATES, best_overall, keep_best, kth_largest, matrix, search_cells,
                                   usable)

#: The most bands of length.
BANDS = 256
#: Candidates whose scores are settled before the thresholds are raised.
STEP = 512
#: Share of the squared length that the leading coordinates hold.
LEADING_SHARE = 0.8


def moments(batches):
    """Partial sums of the outer products of the vectors."""
    for batch in batches:
        x = matrix(pa.chunked_array([batch.column("vector")]))
        yield pa.RecordBatch.from_pydict(
            {"place": np.arange(x.shape[1] ** 2), "total": (x.T @ x).ravel()})


def principal_axes(vectors: DataFrame) -> tuple[np.ndarray, int]:
    """The rotation onto the principal axes of all vectors, strongest first, and how many of
    them hold ``LEADING_SHARE`` of the squared lengths."""
    sums = (vectors.select("vector").mapInArrow(moments, "place long, total double")
            .groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").toPandas())
    size = int(len(sums) ** 0.5)
    _, strength, axes = np.linalg.svd(sums["total"].to_numpy().reshape(size, size))
    held = np.cumsum(strength) / max(strength.sum(), 1e-300)
    return axes.T, min(size, int(np.searchsorted(held, LEADING_SHARE)) + 1)


def largest_products(candidates: tuple[np.ndarray, np.ndarray], queries: tuple[np.ndarray, np.ndarray],
                     axes: np.ndarray, leading: int, k: int, least: np.ndarray) -> tuple[np.ndarray, ...]:
    """Query ids, candidate ids and scores of each query's k largest products with candidates
    other than itself, as far as they are not below ``least``; both sides are (ids, vectors)."""
    query_ids, q = queries
    lengths = np.linalg.norm(candidates[1], axis=1)
    order = np.argsort(-lengths, kind="stable")
    ids, x, lengths = candidates[0][order], candidates[1][order], lengths[order]
    rotated_x, rotated_q = x @ axes, q @ axes
    rest_x = np.linalg.norm(rotated_x[:, leading:], axis=1)
    rest_q = np.linalg.norm(rotated_q[:, leading:], axis=1)
    q_lengths = np.linalg.norm(q, axis=1)
    # Rounding in the rotated products must not exclude a pair that ties.
    slack = 1e-9 * q_lengths * (lengths[0] if len(lengths) else 0.0) + 1e-9
    threshold = least.copy()
    best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    for at in range(0, len(x), STEP):
        step = slice(at, at + STEP)
        active = np.flatnonzero(q_lengths * lengths[at] + slack >= threshold)
        if not len(active):
            break
        bound = (rotated_q[active, :leading] @ rotated_x[step, :leading].T
                 + np.outer(rest_q[active], rest_x[step]))
        row, column = np.nonzero(bound + slack[active, None] >= threshold[active, None])
        if len(row) > bound.size // 8:
            scores = q[active] @ x[step].T
            least = np.maximum(threshold[active], kth_largest(scores, k + 1))
            row, column = np.nonzero(scores >= least[:, None])
            score = scores[row, column]
        else:
            score = np.einsum("ij,ij->i", q[active[row]], x[step][column])
        query, found = active[row], ids[step][column]
        other = query_ids[query] != found
        both = [np.concatenate(pair) for pair in
                zip(best, (query[other], found[other], score[other]))]
        kept = keep_best(*both, k)
        best = tuple(part[kept] for part in both)
        count = np.bincount(best[0], minlength=len(q))
        full = np.flatnonzero(count == k)
        threshold[full] = np.maximum(threshold[full], best[2][np.cumsum(count)[full] - 1])
    return query_ids[best[0]], best[1], best[2]


def top_products(candidates: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` candidates with the largest inner products, exactly.

    Both tables have vec_id and embedding; a query's own id is no candidate for it. Returns
    query_id, rank from 1, vec_id and score, equal scores in the order of vec_id, and fewer rows
    if there are fewer candidates. Vectors that are null, empty, or hold null or non-finite
    components take no part. Products are exact while they stay below 2^53.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    left = staged(usable(candidates).withColumn("length", length))
    right = usable(queries).withColumn("length", length)
    count, query_count = left.count(), right.count()
    schema = "query_id long, vec_id long, score double"
    if not count or not query_count:
        return left.sparkSession.createDataFrame([], schema.replace("vec_id", "rank int, vec_id"))
    axes, leading = principal_axes(left)
    parts = min(BANDS, -(-count // BLOCK_CANDIDATES))
    # Every vector of band n is shorter than border n - 1.
    borders = sorted(set(left.approxQuantile("length", [n / parts for n in range(parts)], 0.1 / parts)),
                     reverse=True)
    band = sum((F.when(F.col("length") < border, 1).otherwise(0) for border in borders), F.lit(0))
    banded = staged(left.withColumn("list", band))
    sizes = {r.list: r["count"] for r in banded.groupBy("list").count().collect()}
    longest = min(sizes)

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        sides = [(t["vec_id"].to_numpy(), matrix(t["vector"]) if len(t) else np.empty((0, len(axes))))
                 for t in (candidates, queries)]
        found = largest_products(*sides, axes, leading, k, queries["least"].to_numpy())
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    def searched(bands: list[int], queries: DataFrame) -> DataFrame:
        return search_cells(banded.where(F.col("list").isin(bands)), queries, {n: sizes[n] for n in bands},
                            query_count, search, schema)

    first = staged(best_overall(searched([longest], right.withColumn("least", F.lit(float("-inf")))
                                         .withColumn("lists", F.array(F.lit(longest)))), k))
    others = sorted(set(sizes) - {longest})
    if not others:
        return first
    least = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    reach = F.array(*[F.struct(F.lit(n).alias("band"), F.lit(borders[n - 1]).alias("length")) for n in others])
    # Rounding must not leave out a band with a tie.
    further = (right.join(least, "vec_id", "left")
               .select(F.col("vec_id").alias("vec_id"), "vector", "length",
                       F.coalesce("least", F.lit(float("-inf"))).alias("least"))
               .withColumn("lists", F.transform(F.filter(reach, lambda b: (
                   b["length"] * F.col("length") * (1 + 1e-9) + 1e-9 >= F.col("least"))), lambda b: b["band"])))
    return best_overall(first.drop("rank").unionByName(searched(others, further)), k)


def quantised_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest integer inner products for every twentieth vector, after components are
    turned into 64ths as a quantised index would hold them."""
    vectors = usable(read(spark, folder, "embeddings")).select(
        "vec_id", F.transform("vector", lambda x: F.floor(64 * x)).alias("embedding"))
    return top_products(vectors, vectors.where("vec_id % 20 = 0")).withColumn(
        "score", F.col("score").cast("long"))
