"""Tests for routing queries to cells by hash prefix, checked against brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import embeddings
from tests.llm.test_embeddings import exact_nearest_neighbors, unit
from trendspark.llm.neighbours import (
    ForestSettings,
    find_nearest_neighbours,
    measure_search_cost,
)
from trendspark.llm.prefix_forest import PrefixForest
from trendspark.llm.prefix_routing import PrefixRouter


def make_embeddings_df(spark, vectors, first_id=0):
    return embeddings(
        spark,
        [(vec_id, vector, None) for vec_id, vector in enumerate(vectors, first_id)],
    )


def small_shard_settings(n_vectors, dimension, **settings):
    return ForestSettings(
        n_trees=16, shard_bytes=n_vectors * (8 * dimension + 12 * 16), **settings
    )


def make_clustered_vectors(count, dimension=16):
    """Generate clusters of 25 similar vectors, so the number of clusters grows with the table size."""
    rng = np.random.default_rng(count)
    centroids = rng.standard_normal((count // 25, dimension))
    return np.repeat(centroids, 25, axis=0) + 0.15 * rng.standard_normal(
        (count, dimension)
    )


def probe_mask(router, query, radius, recall):
    """Return a boolean mask of the cells to probe for a query, assuming the indexed vectors have unit norm."""
    (probe_order,), (n_probes,) = router.itinerary(
        query[None], np.array([radius]), (1, 1), recall
    )
    return np.isin(np.arange(len(probe_order)), probe_order[:n_probes])


@pytest.mark.parametrize("angle", [0.1, 0.5, 1.1])
def test_neighbour_cell_is_probed_at_target_recall(angle):
    query, orthogonal = np.eye(8)[:2]
    neighbours = np.array(
        [
            math.cos(theta) * query + math.sin(theta) * orthogonal
            for theta in (angle, angle / 2, 0)
        ]
    )
    hits, probed_fractions = [], []
    for seed in range(2000):
        router = PrefixRouter(np.zeros(8), 8, seed)
        probed = probe_mask(router, query, 2 * math.sin(angle / 2), 0.9)
        hits.append(probed[router.locate(neighbours)[0]])
        probed_fractions.append(probed.mean())
    recall_at_radius, recall_within_radius, recall_at_query = np.mean(hits, axis=0)
    assert 0.88 <= recall_at_radius <= recall_within_radius <= recall_at_query == 1
    assert np.mean(probed_fractions) < angle * 0.7


def test_probes_all_cells_when_none_can_be_pruned():
    router = PrefixRouter(np.zeros(4), 5, 0)
    query = unit(np.ones(4))
    assert probe_mask(router, query, math.inf, 0.9).all()
    assert probe_mask(router, query, 0.0, 1).all()
    assert probe_mask(router, 0 * query, 1.0, 0.9).all()
    assert probe_mask(router, query, 0.0, 0.9).sum() == 1


def test_radius_bound_terminates_search_early():
    vectors = make_clustered_vectors(2000)
    forest = PrefixForest(np.arange(25, 2000), vectors[25:], n_trees=16, seed=0)
    ids, _, n_scored = forest.search(
        vectors[0], 0, 10, 0.95, radius=exact_nearest_neighbors(vectors, 0)[-1][1]
    )
    assert len(ids) == 0
    assert 10 * n_scored < forest.search(vectors[0], 0, 10, 0.95)[2]


def test_split_cells_do_not_drop_or_duplicate_neighbours(spark, cluster_like):
    vectors = np.random.default_rng(1).integers(1, 4, (300, 6)).astype(float)
    vectors[100:200] = vectors[0]
    df = make_embeddings_df(spark, vectors)
    actual = find_nearest_neighbours(
        df, df.filter("vec_id % 7 = 0"), 10, small_shard_settings(20, 6, recall=1)
    )
    assert sorted(map(tuple, actual.collect())) == [
        (query_id, rank, *neighbour)
        for query_id in range(0, 300, 7)
        for rank, neighbour in enumerate(
            exact_nearest_neighbors(vectors, query_id), start=1
        )
    ]


def test_handles_external_queries_in_empty_cells_or_with_mismatched_dimension(spark):
    vectors = np.outer(np.arange(1, 41), np.eye(6)[0])
    query_vectors = 20 * np.random.default_rng(2).standard_normal((12, 6))
    queries = make_embeddings_df(spark, [*query_vectors, [1.0, 2.0]], first_id=100)
    actual = find_nearest_neighbours(
        make_embeddings_df(spark, vectors),
        queries,
        3,
        small_shard_settings(5, 6, recall=1),
    )
    assert sorted(row[:3] for row in actual.collect()) == [
        (query_id, rank, vec_id)
        for query_id, query in enumerate(query_vectors, 100)
        for rank, (vec_id, _) in enumerate(
            exact_nearest_neighbors(np.vstack([vectors, query]), 40, 3), start=1
        )
    ]


def test_search_cost_grows_sublinearly_and_recall_meets_target(spark):
    settings = small_shard_settings(125, 16)
    costs = []
    for count in (500, 4000):
        vectors = make_clustered_vectors(count)
        df = make_embeddings_df(spark, vectors)
        queries = df.filter("vec_id % 20 = 0")
        costs.append(
            measure_search_cost(df, queries, 10, settings)
            .agg(F.avg("n_shards"), F.avg("n_scored"))
            .first()
        )
    assert all(large < 8 * 0.6 * small for small, large in zip(*costs))

    expected = {
        (query, vec_id)
        for query in range(0, 4000, 20)
        for vec_id, _ in exact_nearest_neighbors(vectors, query)
    }
    actual = set(
        find_nearest_neighbours(df, queries, 10, settings)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected)
    assert len(actual & expected) >= settings.recall * len(expected)
