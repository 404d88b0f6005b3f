"""k-means clustering of integer vectors that rescans only vectors whose cluster may change.

Every vector keeps its exact distance to its own centroid and a lower bound on the distance to any
other. When centroids move, the bound is loosened by less than the whole drift: all vectors of a
cluster lie in a sphere around its old centroid, and in the plane through that and another
centroid's path, the sphere limits how much nearer the other can have come. If all others have
moved away, the bound even grows. Only vectors whose own centroid is not clearly nearer than the
bound are compared with all centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.llm.common import read
from stridekit.llm.vectors import matrix, usable
from stridekit.sources.files import stage

CLUSTERS, ROUNDS = 16, 3
#: Rounding must not make a bound look better than it is.
SLACK = 1e-9


@dataclass(frozen=True)
class Clustering:
    """Each vector's cluster and squared distance, and for each cluster its centroid."""

    vectors: DataFrame
    centroids: np.ndarray


def scan(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's nearest centroid (ties: the first), the squared distance to it, and the distance
    to the nearest of the others."""
    squares = (np.einsum("ij,ij->i", x, x)[:, None] + np.einsum("ij,ij->i", centroids, centroids)
               - 2 * x @ centroids.T)
    cluster = squares.argmin(axis=1)
    own = squares[np.arange(len(x)), cluster]
    squares[np.arange(len(x)), cluster] = np.inf
    return cluster, own, np.sqrt(squares.min(axis=1))


def approach(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer any other centroid can have come to a vector of it.

    Seen from another centroid's old place, the cluster's sphere fills a cone. In the plane through
    both centroids and the path of the move, the centroid comes nearer to a vector by at most the
    length of the path times the cosine of the angle between the path and the cone.
    """
    move = new - old
    drift = np.linalg.norm(move, axis=1)
    apart = np.linalg.norm(old[:, None] - old[None], axis=2)
    ahead = old @ move.T - np.einsum("ij,ij->i", old, move)
    span = np.where(apart * drift > 0, apart * drift, 1)
    path = np.arccos(np.clip(ahead / span, -1, 1))
    outside = apart > radius[:, None]
    half = np.arcsin(np.divide(radius[:, None], apart, out=np.ones_like(apart), where=outside))
    nearer = drift * np.where(outside, np.cos(np.maximum(path - half, 0)), 1)
    np.fill_diagonal(nearer, -np.inf)
    return nearer.max(axis=1)


def assign(vectors: DataFrame, new: np.ndarray, old: np.ndarray | None = None,
           radius: np.ndarray | None = None) -> DataFrame:
    """``vectors`` with cluster, distance (squared) and other (a lower bound on the distance to any
    other centroid), given the centroids and clusters' radii that their present values are for."""
    nearer = None if old is None else approach(old, new, radius)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(pa.chunked_array([batch["vector"]])).astype(float)
            if nearer is None:
                cluster, own, other = scan(x, new)
            else:
                cluster = batch["cluster"].to_numpy().copy()
                own = np.square(x - new[cluster]).sum(axis=1)
                other = batch["other"].to_numpy() - nearer[cluster]
                unsure = np.flatnonzero(np.sqrt(own) * (1 + SLACK) + SLACK >= other * (1 - SLACK))
                other = other.copy()
                cluster[unsure], own[unsure], other[unsure] = scan(x[unsure], new)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], pa.array(cluster.astype(np.int32)),
                 pa.array(own.astype(np.int64)), pa.array(other)],
                ["vec_id", "vector", "cluster", "distance", "other"])

    return vectors.mapInArrow(assigned, "vec_id long, vector array<long>, cluster int, distance long, "
                                        "other double")


def clustered(vectors: DataFrame, *, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1) -> Clustering:
    """Cluster ``vectors`` (vec_id, vector as equally long arrays of whole numbers).

    Centroids start as the vectors with the smallest hashes of ``seed`` and vec_id. Each round
    assigns all vectors, ties to the first centroid, and moves every centroid to the floor of its
    vectors' mean; one without vectors stays. After the last round all are assigned once more. With
    fewer vectors than ``clusters`` each starts a cluster. Equal vectors are always together.
    Distances are exact while they stay below 2^53. Each assignment is written to the shared folder.
    """
    spark = vectors.sparkSession
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(order, "vector").limit(clusters).select("vector").collect()
    if not first:
        return Clustering(vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")),
                          np.empty((0, 0), np.int64))
    new = np.array([row.vector for row in first], np.int64)
    current = stage(spark, assign(vectors, new.astype(float)), "clusters")
    for _ in range(rounds):
        old, radius = new.copy(), np.zeros(len(new))
        sums = [F.sum(F.get("vector", F.lit(n))) for n in range(new.shape[1])]
        for cluster, size, furthest, total in current.groupBy("cluster").agg(
                F.count("*"), F.max("distance"), F.array(*sums)).collect():
            new[cluster] = [part // size for part in total]
            radius[cluster] = furthest ** 0.5 * (1 + SLACK)
        current = stage(spark, assign(current, new.astype(float), old.astype(float), radius), "clusters")
    return Clustering(current.select("vec_id", "cluster", "distance"), new)


def quantised(vectors: DataFrame, size: int) -> DataFrame:
    """Usable vectors of ``size`` components in 64ths."""
    return usable(vectors).where(F.size("vector") == size).select(
        "vec_id", F.transform("vector", lambda x: F.floor(64 * x)).alias("vector"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the 64-component embeddings, with the distances within each and over all."""
    result = clustered(quantised(read(spark, folder, "embeddings"), 64))
    digests = [(n, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
               for n, centroid in enumerate(result.centroids.tolist())]
    inertia = result.vectors.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row for each cluster.
    clusters = (spark.createDataFrame(digests, "cluster int, centroid_sha256 string").join(inertia, "cluster")
                .withColumn("inertia", inertia.agg(F.sum("cluster_inertia")).scalar()))
    return result.vectors.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
