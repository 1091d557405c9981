"""Tests for SetSketch, connected components and near-duplicate grouping against brute-force references."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    reference_connected_components,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from trendspark.llm import setsketch, tiles
from trendspark.llm.arrays import lengths_to_offsets
from trendspark.llm.components import LINK_SCHEMA, connected_components
from trendspark.llm.near_duplicates import (
    NearDuplicateRule,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows, width):
    shingle_sets = [(row[0], shingles(row[1], width)) for row in rows]
    eligible = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if shingle_set and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(eligible, 2)
        if 180 * len(x & y) >= 80 * (len(x) + len(y))
    ]
    roots = reference_connected_components(
        [doc_id for doc_id, _ in shingle_sets], edges
    )
    return Counter(
        (doc_id, len(s), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, s in shingle_sets
    )


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def sketch(*sets, n_registers=256):
    return setsketch.sketch_sets(
        np.concatenate(sets), lengths_to_offsets([len(s) for s in sets]), n_registers
    )


def hashes(seed, count):
    return np.random.default_rng(seed).integers(1 << 64, size=count, dtype=np.uint64)


@pytest.mark.parametrize("size", [2, 300, 100_000])
def test_merged_sketches_equal_sketch_of_union(size):
    elements = hashes(size, size)
    first, second, empty = sketch(
        elements[: size * 2 // 3], elements[size // 2 :], elements[:0]
    )
    (union,) = sketch(elements)
    assert np.array_equal(setsketch.merge(first, second), union) and not empty.any()
    assert setsketch.estimate_cardinality(union) == pytest.approx(size, rel=0.2)


def test_joint_estimate_maximizes_likelihood_and_outperforms_register_match_rate():
    sets = [hashes(seed, 200) for seed in range(400)]
    full = sketch(*sets)
    subset = sketch(*(s[:100] for s in sets))
    likelihood = setsketch.JointLikelihood(
        full, subset, np.full(400, 200), np.full(400, 100)
    )
    assert (full == subset).mean() == pytest.approx(0.5, abs=0.005)
    assert (
        np.square(likelihood.estimate() - 0.5).mean()
        < np.square((full == subset).mean(axis=1) - 0.5).mean() / 2
    )

    shifted = setsketch.JointLikelihood(
        sketch(*(s[:180] for s in sets)),
        sketch(*(s[20:] for s in sets)),
        *np.full((2, 400), 180),
    )
    grid = np.linspace(0.5, 0.99, 491)
    assert shifted.estimate() == pytest.approx(
        grid[shifted.log(grid[:, None]).argmax(axis=0)], abs=0.002
    )
    assert (
        shifted.may_reach(0.8, 1e-6).all() and not shifted.may_reach(0.98, 1e-6).any()
    )


def test_connected_components_handles_chains_and_stars_spanning_many_tasks(spark):
    nodes = random.Random(1).sample(range(-500, 500), 200)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[70], other) for other in nodes[70:]),
    ]
    random.Random(2).shuffle(edges)
    actual = connected_components(
        spark.createDataFrame(edges * 2, LINK_SCHEMA), links_per_task=20
    )
    expected = {
        node: root
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    }
    assert sorted(map(tuple, actual.collect())) == sorted(expected.items())


@pytest.mark.parametrize("block_size", [512, 4])
def test_groups_match_brute_force(spark, cluster_like, block_size):
    base = generate_text("base", 150)
    words = [f"w{i}" for i in range(400)]
    texts = [
        *(generate_text(i, 5 + i) for i in range(30)),
        *[base] * 40,
        *(apply_random_edits(base, i, 1 + i % 6) for i in range(70)),
        *(" ".join(words[start : start + 103]) for start in range(0, 100, 10)),
        # Pairs with Jaccard similarity exactly at and just below the 0.8 threshold.
        *(" ".join(words[300 : 303 + count]) for count in (50, 40)),
        *(" ".join(reversed(words[: 3 + count])) for count in (100, 79)),
        *(
            "one two",
            "ONE\tTwo ",
            "one two three",
            "É",
            "é",
            "",
            None,
            apply_random_edits(generate_text("long", 30_000), 0, 50),
        ),
    ]
    rows = (
        list(zip(random.Random(0).sample(range(800), len(texts)), texts))
        + edge_case_rows()
        + [(902, base)]
    )
    rule = NearDuplicateRule(shingle_words=4, block_size=block_size)
    groups = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)), rule
    )
    assert Counter(map(tuple, groups.collect())) == brute_force(rows, 4)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (3, text),
        (2, apply_random_edits(text, 0, 1)),
        (1, other_text),
        *edge_case_rows(),
        (None, other_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(row["doc_id"] for row in deduplicated.collect()) == Counter(
        [1, 2, -5, *range(900, 905), None, None]
    )


def test_tile_text_size_is_bounded_for_long_near_duplicates(spark, monkeypatch):
    shared_text = generate_text("long", 20_000)
    tile_bytes = []
    original_map_tiles = tiles.map_tiles

    def record_tile_sizes(tiled, *args):
        if "text" in tiled.columns:
            tile_bytes.extend(
                row[1]
                for row in tiled.groupBy("tile").agg(F.sum(F.length("text"))).collect()
            )
        return original_map_tiles(tiled, *args)

    monkeypatch.setattr(tiles, "map_tiles", record_tile_sizes)
    docs = documents(
        spark, [(doc_id, f"{shared_text} copy {doc_id}") for doc_id in range(120)]
    )
    groups = find_near_duplicate_groups(docs, NearDuplicateRule(block_size=128))
    assert {row["component_id"] for row in groups.collect()} == {0}
    assert max(tile_bytes) < 40 * len(shared_text)
