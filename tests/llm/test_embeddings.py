"""Test nearest neighbour search and embedding deduplication against brute-force results."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    embeddings,
    reference_connected_components,
    with_conflicting_columns,
)
from trendspark.llm import queries, tiles
from trendspark.llm.binary_codes import Quantizer
from trendspark.llm.embedding_duplicates import (
    CosineRule,
    find_embedding_duplicate_groups,
)
from trendspark.llm.neighbours import ForestSettings, find_nearest_neighbours
from trendspark.llm.prefix_forest import PrefixForest


def invalid_rows(dimension):
    non_finite_vectors = [
        [value, *[1.0] * (dimension - 1)]
        for value in (None, math.nan, math.inf, -math.inf)
    ]
    vectors = [
        None,
        [],
        [0.0] * dimension,
        [-0.0] * dimension,
        [0.0],
        *non_finite_vectors,
    ]
    return [(-1 - i, vector, 0) for i, vector in enumerate(vectors * 2)] + [
        (None, [1.0] * dimension, 0)
    ]


def exact_nearest_neighbors(vectors, query_index, k=10):
    distances = np.sqrt(np.square(vectors - vectors[query_index]).sum(axis=1))
    return [
        (i, distances[i])
        for i in np.argsort(distances, kind="stable").tolist()
        if i != query_index
    ][:k]


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@pytest.mark.parametrize("shape", ["sphere", "clusters", "unequal lengths"])
def test_prefix_forest_meets_target_recall(shape):
    rng = np.random.default_rng(0)
    noise = rng.standard_normal((4000, 48))
    vectors = {
        "sphere": unit(noise),
        "clusters": 50 + 3 * noise[rng.integers(40, size=4000)] + noise[::-1],
        "unequal lengths": noise * rng.lognormal(0, 0.5, (4000, 1)),
    }[shape]
    forest = PrefixForest(np.arange(4000), vectors, n_trees=64, seed=0)
    actual = [
        set(forest.search(vectors[query], query, 10, 0.95)[0]) for query in range(100)
    ]
    assert (
        np.mean(
            [
                i in actual[query]
                for query in range(100)
                for i, _ in exact_nearest_neighbors(vectors, query)
            ]
        )
        >= 0.95
    )


def test_full_recall_search_is_exact_and_breaks_ties_by_id(spark):
    vectors = np.random.default_rng(1).integers(1, 4, (300, 6)).astype(float)
    vectors[100:200] = vectors[0]
    rows = [(vec_id, vector, None) for vec_id, vector in enumerate(vectors)]
    df = with_conflicting_columns(embeddings(spark, rows + rows[:30] + invalid_rows(6)))
    result_df = find_nearest_neighbours(
        df, df.filter(F.col("vec_id") % 7 == 0), 10, ForestSettings(recall=1, n_trees=4)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (query_id, rank, *neighbour)
        for query_id in range(0, 300, 7)
        for rank, neighbour in enumerate(
            exact_nearest_neighbors(vectors, query_id), start=1
        )
    ]


def test_returns_all_candidates_when_fewer_than_k(spark):
    df = embeddings(
        spark, [(0, [1.0, 0.0], 0), (1, [-1.0, 0.0], 0), (2, [1.0, 3.0], 1)]
    )
    result_df = find_nearest_neighbours(df, df.filter("vec_id = 0"))
    assert sorted(map(tuple, result_df.collect())) == [(0, 1, 1, 2.0), (0, 2, 2, 3.0)]


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    rng, rows, edges, neighbours = np.random.default_rng(3), [], [], []
    for dimension, count in {4: 60, 3: 25, 1: 4, 300: 2, 9: 1}.items():
        vectors, offset = rng.standard_normal((count, dimension)), len(rows)
        vectors[-1] = vectors[0]
        rows += [(offset + i, vector, 0) for i, vector in enumerate(vectors)]
        edges += (
            offset + np.argwhere(np.triu(unit(vectors) @ unit(vectors).T >= 0.93, 1))
        ).tolist()
        neighbours += [
            (offset + i, offset + j)
            for i in range(count)
            for j, _ in exact_nearest_neighbors(vectors, i)
        ]
    df = embeddings(spark, rows)
    component_ids = reference_connected_components(range(len(rows)), edges)
    result_df = find_nearest_neighbours(
        df, df, 10, ForestSettings(recall=1, n_trees=4)
    ).orderBy("query_id", "rank")
    assert result_df.select("query_id", "vec_id").collect() == neighbours
    expected = [
        (i, np.ravel(edges).tolist().count(i), component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]
    assert sorted(find_embedding_duplicate_groups(df).collect()) == expected


def test_nearest_embeddings_query_meets_target_recall(spark, medium):
    rows = sorted(medium.rows("embeddings"), key=lambda row: row["vec_id"])
    ids = [row["vec_id"] for row in rows]
    vectors = np.array([row["embedding"] for row in rows])
    query_indices = [i for i, vec_id in enumerate(ids) if vec_id % 100 == 0]
    expected = {
        (ids[i], ids[j])
        for i in query_indices
        for j, _ in exact_nearest_neighbors(vectors, i)
    }
    actual = set(
        queries.nearest_embeddings(spark, medium.folder)
        .select("query_id", "vec_id")
        .collect()
    )
    assert Counter(query_id for query_id, _ in actual) == {
        ids[i]: 10 for i in query_indices
    }
    assert len(actual & expected) >= 0.9 * len(expected)


def test_quantized_similarity_is_unbiased_and_within_error_bound():
    base, orthogonal = np.eye(63)[:2]
    pair = np.array([base, 0.93 * base + math.sqrt(1 - 0.93**2) * orthogonal])
    errors, std_devs = [], []
    for seed in range(500):
        quantizer = Quantizer(63, np.random.default_rng(seed))
        codes = quantizer.encode(pair)
        binary_variances, rounding_variances = quantizer.error_variances(codes, 0.93)
        errors.append(
            quantizer.corrected_corners(codes)[0] @ quantizer.rounded_vectors(codes)[1]
            - 0.93
        )
        std_devs.append(
            math.sqrt(binary_variances[0] + rounding_variances[1]) / codes["factor"][0]
        )
    assert abs(np.mean(errors)) < 0.005
    assert 0.7 < np.std(np.divide(errors, std_devs)) < 1.05


@pytest.mark.parametrize(
    "rule", [CosineRule(), CosineRule(bucket_size=8, block_size=16)]
)
def test_duplicate_groups_match_brute_force(spark, cluster_like, rule):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((400, 24))
    vectors[:150] = vectors[399] + 0.3 * vectors[:150]
    vectors[150:180] = vectors[1]
    vectors[180:200] = vectors[200:220] * rng.uniform(0.01, 100, (20, 1))
    angles = np.arange(8)[:, None] * 0.3
    vectors[220:228] = np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1]
    labels = [None if i % 50 == 49 else int(i % 10 == 0) for i in range(400)]

    similar_pairs = np.argwhere(
        np.triu(unit(vectors) @ unit(vectors).T >= 0.93, 1)
    ).tolist()
    edges = [
        (a, b)
        for a, b in similar_pairs
        if labels[a] is not None and labels[a] == labels[b]
    ]
    rows = list(zip(range(400), vectors, labels))
    rows += rows[:5] + invalid_rows(24)
    component_ids = reference_connected_components([row[0] for row in rows], edges)
    degrees = Counter(np.ravel(edges).tolist())
    expected = Counter(
        (
            vec_id,
            degrees[vec_id],
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id, _, _ in rows
    )
    result_df = find_embedding_duplicate_groups(
        with_conflicting_columns(embeddings(spark, rows)), rule
    )
    assert Counter(map(tuple, result_df.collect())) == expected


def test_dense_group_vectors_are_tiled_once(spark, monkeypatch):
    vectors = np.random.default_rng(4).standard_normal((3000, 64))
    vectors[:2000] = vectors[0] + 0.1 * vectors[:2000]
    original_map_tiles = tiles.map_tiles
    tiled_row_counts = []

    def spy_map_tiles(tiled_df, *args):
        if "embedding" in tiled_df.columns:
            tiled_row_counts.append(tiled_df.count())
        return original_map_tiles(tiled_df, *args)

    monkeypatch.setattr(tiles, "map_tiles", spy_map_tiles)
    result_df = find_embedding_duplicate_groups(
        embeddings(spark, [(i, vector, 0) for i, vector in enumerate(vectors)])
    )
    degrees = (unit(vectors) @ unit(vectors).T >= 0.93).sum(axis=1) - 1
    component_ids = [0] * 2000 + list(range(2000, 3000))
    assert sorted(result_df.drop("kept").collect()) == list(
        zip(range(3000), degrees, component_ids)
    )
    # The dense group spans two blocks, so each of its vectors is replicated to two tiles.
    assert 4000 <= sum(tiled_row_counts) < 4400
