import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from stridekit.llm.neighbours import (adaptive_scan, embedding_neighbours, nearest_centre, nearest_centres,
                                      nearest_neighbours)
from stridekit.llm.top_products import largest_products, quantised_products, top_products
from stridekit.llm.vectors import BLOCK_CANDIDATES, QUERY_SLICE
from stridekit.session import scratch_path

SCHEMA = "vec_id long, embedding array<float>, vector string, list int"


def brute_force(ids, x, k):
    """Rows (query_id, rank, vec_id, score) for every twentieth id."""
    out = []
    for i in np.flatnonzero(ids % 20 == 0):
        scores = x @ x[i]
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[i]][:k]
        out += [(ids[i], n + 1, ids[j], scores[j]) for n, j in enumerate(order)]
    return out


def embeddings(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    rows = [r for r in rows if r.embedding and None not in r.embedding
            and np.isfinite(r.embedding).all()]
    return np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)


@pytest.mark.parametrize("name", ["sf0.01", "odd", "sf0.1"])
def test_quantised_products_are_exact(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    ids, x = embeddings(spark, folder)
    rows = [tuple(r) for r in quantised_products(spark, folder).collect()]
    assert sorted(rows) == sorted(brute_force(ids, np.floor(64 * x), 20))


def test_lengths_differ_and_ties(spark):
    rng = np.random.default_rng(1)
    x = np.round(rng.normal(size=(9_000, 6)) * rng.pareto(2, size=(9_000, 1)), 1)
    x[2_000:5_000] = x[0]
    ids = rng.permutation(9_000)
    rows = [(int(i), [float(v) for v in row], "theirs", 1) for i, row in zip(ids, 10 * x)]
    odd = [(20_000, None, "", 1), (20_020, [None] * 6, "", 1), (20_040, [float("nan")] * 6, "", 1),
           (20_060, [], "", 1), (20_080, [float("inf")] * 6, "", 1)]
    vectors = spark.createDataFrame(rows + odd, SCHEMA)
    found = top_products(vectors, vectors.where("vec_id % 20 = 0"), 7).collect()
    exact = brute_force(ids, np.round(10 * x), 7)
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == sorted(r[:3] for r in exact)
    assert top_products(vectors.limit(0), vectors).count() == 0
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0
    near = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 7).collect()
    pairs = {(r[0], r[2]) for r in exact}
    assert len(pairs & {(r.query_id, r.vec_id) for r in near}) > 0.9 * len(pairs)


@pytest.mark.parametrize("name", ["sf0.01", "odd", "sf0.1"])
def test_neighbours_reach_recall(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    ids, x = embeddings(spark, folder)
    exact = {(r[0], r[2]): r[3] for r in brute_force(ids, x, 20)}
    found = embedding_neighbours(spark, folder).collect()
    assert len(found) == len(exact)
    hits = [r for r in found if (r.query_id, r.vec_id) in exact]
    assert len(hits) >= 0.9 * len(exact)
    assert all(abs(r.score - exact[r.query_id, r.vec_id]) < 1e-12 for r in hits)


def test_infinite_components_take_no_part_in_quantised_search(spark):
    rows = [(20 * n, [0.5, n / 64], "theirs", 1) for n in range(5)] + [(7, [float("inf"), 0.0], "", 1), (8, None, "", 1)]
    folder = scratch_path(spark, "embeddings")
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "embeddings.parquet"))
    found = quantised_products(spark, folder).collect()
    assert len(found) == 20 and {r.vec_id for r in found} == {20 * n for n in range(5)}


def test_a_full_cell_needs_bounded_memory():
    """Queries of a cell are searched in slices, whose number doesn't change what is found."""
    rng = np.random.default_rng(4)
    sides = [(np.arange(n), rng.normal(size=(n, 64))) for n in (BLOCK_CANDIDATES, QUERY_SLICE)]
    tracemalloc.start()
    largest_products(*sides, np.eye(64), 30, 20, np.full(QUERY_SLICE, -np.inf))
    adaptive_scan(*sides, np.linalg.qr(rng.normal(size=(65, 65)))[0], 20.0, 20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500e6


def test_small_clusters_get_all_neighbours(spark):
    sizes = [250] * 8 + [8] * 3
    x = np.repeat(np.eye(len(sizes)), sizes, axis=0)
    vectors = spark.createDataFrame([(i, row.tolist(), "theirs", 1) for i, row in enumerate(x)], SCHEMA)
    found = nearest_neighbours(vectors, vectors.where("vec_id % 250 = 0 or vec_id >= 2000")).collect()
    count = Counter(r.query_id for r in found)
    assert len(count) == 32 and set(count.values()) == {20}
    assert all(sum(r.score for r in found if r.query_id == i) == 7 for i in range(2000, 2024))


def test_nearest_centre_is_the_first_of_all_in_order():
    """Also among equal centres and for rows that are equally far from several."""
    x = np.random.default_rng(6).integers(-1, 2, size=(500, 3)).astype(float)
    centres = np.vstack([x[:40], x[:40]])
    assert (nearest_centre(x, centres) == nearest_centres(x, centres, 80)[:, 0]).all()


def test_scan_gathers_no_vectors_while_most_pairs_are_left():
    rng = np.random.default_rng(4)
    candidates, queries = [(np.arange(n), rng.normal(size=(n, 64))) for n in (1_500, 1_000)]
    tracemalloc.start()
    adaptive_scan(candidates, queries, np.linalg.qr(rng.normal(size=(65, 65)))[0], 20.0, 20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80e6
