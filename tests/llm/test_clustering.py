import hashlib

import numpy as np

from stridekit.llm import clustering


def plain(rows, clusters, rounds, seed=1):
    """Lloyd's algorithm with whole numbers and full scans."""
    order = sorted(rows, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [list(r[1]) for r in order[:clusters]]

    def nearest(vector):
        squares = [sum((a - b) ** 2 for a, b in zip(vector, c)) for c in centroids]
        return squares.index(min(squares)), min(squares)

    for _ in range(rounds):
        members = {}
        for _, vector in rows:
            members.setdefault(nearest(vector)[0], []).append(vector)
        for cluster, own in members.items():
            centroids[cluster] = [sum(part) // len(own) for part in zip(*own)]
    return sorted((vec_id, *nearest(vector)) for vec_id, vector in rows), centroids


def test_clusters_match_full_scans(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(-60, 60, (5, 6))
    rows = [(n, (centres[n % 5] + rng.integers(-25, 26, 6)).tolist()) for n in range(600)]
    rows += [(1000 + n, rows[0][1]) for n in range(300)]  # one vector repeated often
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    for clusters, rounds in ((7, 3), (16, 1)):
        result = clustering.clustered(df, clusters=clusters, rounds=rounds)
        expected, centroids = plain(rows, clusters, rounds)
        assert sorted(map(tuple, result.vectors.collect())) == expected
        assert result.centroids.tolist() == centroids


def test_bounds_hold_and_are_tighter_than_the_drift():
    rng = np.random.default_rng(3)
    old = rng.normal(size=(6, 4)) * 10
    new = old + rng.normal(size=(6, 4))
    x = np.repeat(old, 700, axis=0) + rng.normal(size=(4200, 4)) * 2
    before, after = (np.linalg.norm(x[:, None] - c[None], axis=2) for c in (old, new))
    own = before.argmin(axis=1)
    radius = np.array([before[own == n, n].max(initial=0) for n in range(6)])
    nearer = clustering.approach(old, new, radius)
    drift = np.linalg.norm(new - old, axis=1)
    for n in range(6):
        others = [m for m in range(6) if m != n]
        came = (before - after)[own == n][:, others]
        assert came.max(initial=-np.inf) <= nearer[n] + 1e-9
        assert nearer[n] <= drift[others].max() + 1e-9
    assert (nearer < np.array([np.delete(drift, n).max() for n in range(6)])).any()


def test_few_and_unusable_vectors(spark):
    rows = [(1, [0.5, 1.0]), (2, [0.5, None]), (3, None), (4, [float("inf"), 1.0]), (5, [1.0]), (6, [-0.01, 0.0])]
    vectors = clustering.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 2)
    assert sorted(map(tuple, vectors.collect())) == [(1, [32, 64]), (6, [-1, 0])]
    result = clustering.clustered(vectors)
    assert {r.distance for r in result.vectors.collect()} == {0} and len(result.centroids) == 2
    assert clustering.clustered(vectors.where("vec_id = 0")).vectors.count() == 0
