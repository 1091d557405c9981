"""Near-duplicate document detection using LSH banding over SetSketch registers.

1. Sketch each text without a shuffle, and collapse documents with identical shingle sets into one class.
2. Bucket classes that collide on a band of registers. Within each bucket, a joint likelihood test on
   the sketches selects the near-duplicate candidates.
3. Fetch only the candidates' texts, and verify links against the full shingle sets.
4. Merge the verified links into connected components.

Large buckets are first searched block by block, which takes linear time and already connects large clusters
of near-duplicates. A second pass compares every member outside the bucket's main component with all other
members, so no pair that could still merge two components is skipped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.llm import tiles
from trendspark.llm.arrays import (
    TEXT_BYTES_PER_CHUNK,
    slice_by_weight,
    lengths_to_parent_indices,
    pack_rows,
    concat_ranges,
    mix64,
    iter_text_chunks,
    unpack_rows,
)
from trendspark.llm.components import (
    LINK_SCHEMA,
    connected_components,
    find_local_roots,
)
from trendspark.llm.hot_keys import skew_join
from trendspark.llm.setsketch import REGISTER_DTYPE, JointLikelihood, sketch_sets
from trendspark.llm.sieves import replicate_rows, bloom_filter_by_id
from trendspark.llm.words import build_shingle_sets
from trendspark.sources.scratch import materialize

_PAIRS_PER_BATCH = 1 << 13
_SHINGLES_PER_PRODUCT = 2048
_SHINGLES_PER_PLACE = 2048


@dataclass(frozen=True)
class NearDuplicateRule:
    """Links documents whose ``shingle_words``-word shingle sets meet the Jaccard ``similarity`` threshold.

    Banding and the likelihood test each miss a pair at the threshold with probability at most ``miss_chance``,
    and more similar pairs far less often. ``block_size`` only affects how work is partitioned: it is the number
    of slots per block, and a long text uses one slot per 2048 shingles, which bounds task memory.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    registers_per_band: int = 5
    miss_chance: float = 1e-6
    block_size: int = 512

    @property
    def n_bands(self) -> int:
        """The minimum number of bands that keeps the false-negative rate within ``miss_chance``."""
        band_miss_prob = 1 - self.similarity**self.registers_per_band
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def is_met(self, intersections: np.ndarray, unions: np.ndarray) -> np.ndarray:
        """Test similarity using integer arithmetic, so that pairs exactly at the threshold match."""
        threshold = Fraction(self.similarity).limit_denominator(10_000)
        return intersections * threshold.denominator >= unions * threshold.numerator


def find_near_duplicate_groups(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle becomes a single
    shingle; a null or blank text has none and matches nothing. Rows that share an id are treated as one
    document with the links of all their texts. Rows with a null id are kept, match nothing and have no
    component. Texts can be any length, other columns are ignored, and empty input returns no rows.
    """
    return _groups(docs, rule).drop("member")


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, plus all rows with a null id.

    All columns are preserved. If several rows share the retained id, the one with the smallest text hash is kept.
    """
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    id_stats = (
        _groups(docs_with_id, rule)
        .groupBy("doc_id", "kept")
        .agg(F.min("member").alias("row_key"), F.count("*").alias("n"))
    )
    # For a duplicated id, one row gets a copy; a single zero-copy plan entry covers all the others.
    copies = (
        F.when(~F.col("kept"), F.lit([0]))
        .when(F.col("n") > 1, F.lit([1, 0]))
        .otherwise(F.lit([1]))
    )
    plan = materialize(
        id_stats.select("doc_id", "row_key", F.explode(copies).alias("copies")),
        "survivors",
    )
    return docs.filter(F.col("doc_id").isNull()).unionByName(
        replicate_rows(docs_with_id, plan, _member_hash())
    )


def _member_hash() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _groups(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", _member_hash().alias("member")
    )
    sketches = materialize(_compute_sketches(texts, rule), "sketches")
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    representative = F.min(
        F.struct("doc_id", "member", "n_shingles", "registers")
    ).alias("first")
    classes = valid_sketches.groupBy("fingerprint").agg(
        representative, F.count("*").alias("copies")
    )
    classes = materialize(
        classes.select("fingerprint", "copies", "first.*"), "shingle-classes"
    )

    parents = classes.filter(F.col("copies") > 1).select(
        "fingerprint", "copies", F.col("doc_id").alias("parent")
    )
    duplicates = skew_join(valid_sketches, parents, "fingerprint", "copies")
    duplicate_links = duplicates.select(F.col("doc_id").alias("node"), "parent")
    components = connected_components(
        _find_class_links(classes, texts, rule).unionByName(duplicate_links)
    )

    component_id = F.coalesce("parent", "doc_id")
    return sketches.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("parent").isNull().alias("kept"),
        "member",
    )


def _compute_sketches(texts: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text_chunk in iter_text_chunks(batches):
            shingles, offsets = build_shingle_sets(text_chunk, rule.shingle_words)
            digests = [
                xxhash.xxh3_128_digest(shingles[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "member": batch["member"],
                    "n_shingles": np.diff(offsets),
                    "fingerprint": digests,
                    "registers": pack_rows(
                        sketch_sets(
                            shingles, offsets, rule.n_bands * rule.registers_per_band
                        )
                    ),
                }
            )

    schema = "doc_id bigint, member bigint, n_shingles bigint, fingerprint binary, registers binary"
    return texts.mapInArrow(sketch_batches, schema)


def _find_class_links(
    classes: DataFrame, texts: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Find enough links between class representatives to recover their connected components."""
    band_bytes = rule.registers_per_band * np.dtype(REGISTER_DTYPE).itemsize
    n_slots = F.least(
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE), F.lit(rule.block_size)
    )
    buckets = tiles.shared_buckets(
        classes, "registers", rule.n_bands, band_bytes, weight=n_slots
    )
    buckets = materialize(buckets, "shared-buckets")
    candidates = classes.drop("fingerprint", "copies").join(
        buckets.select("member").distinct(), "member"
    )
    candidates = materialize(candidates, "suspect-sketches")
    candidate_texts = (
        bloom_filter_by_id(texts, candidates).drop("doc_id").dropDuplicates(["member"])
    )
    candidates = materialize(candidates.join(candidate_texts, "member"), "suspects")

    block = tiles.random_block(F.ceil(F.col("size") / rule.block_size))
    singletons = candidates.withColumn("component", F.col("doc_id"))
    links = _verify_candidate_links(
        tiles.assign_tiles(buckets, block, F.array(block)), singletons, rule
    )
    large_buckets = buckets.filter(F.col("size") > rule.block_size)
    if large_buckets.isEmpty():
        return links

    components = connected_components(links)
    labels = candidates.select("member", F.col("doc_id").alias("node")).join(
        components, "node", "left"
    )
    labels = materialize(
        labels.select("member", F.coalesce("parent", "node").alias("component")),
        "suspect-components",
    )
    cross_tiles = tiles.build_cross_component_tiles(
        large_buckets.join(labels, "member"), rule.block_size
    )
    return components.unionByName(
        _verify_candidate_links(cross_tiles, candidates.join(labels, "member"), rule)
    )


def _verify_candidate_links(
    tile_members: DataFrame, candidates: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    with_sketches = tile_members.join(
        candidates.select("member", "component", "n_shingles", "registers"), "member"
    )
    filtered = tiles.map_tiles(
        with_sketches,
        lambda batch, offsets: _filter_candidates(batch, offsets, rule),
        tiles.TILE_SCHEMA,
    )
    with_texts = filtered.join(candidates.select("member", "doc_id", "text"), "member")
    return tiles.map_tiles(
        with_texts,
        lambda batch, offsets: _verify_tiles(batch, offsets, rule),
        LINK_SCHEMA,
    )


def _filter_candidates(
    batch: pa.RecordBatch, offsets: np.ndarray, rule: NearDuplicateRule
) -> pa.RecordBatch:
    """Keep tile members whose sketches indicate a possible match with a member of another component."""
    registers = unpack_rows(batch["registers"], REGISTER_DTYPE)
    sizes, components, bands = (
        batch[name].to_numpy() for name in ("n_shingles", "component", "band")
    )
    band_keys = np.zeros((len(registers), rule.n_bands), np.uint64)
    for register_idx in range(rule.registers_per_band):
        band_keys = mix64(
            band_keys + registers[:, register_idx :: rule.registers_per_band]
        )
    is_earlier_band = np.arange(rule.n_bands) < bands[:, None]

    is_candidate = np.zeros(len(registers), bool)
    starts, counts = tiles.comparison_ranges(batch, offsets)
    for chunk in slice_by_weight(counts, _PAIRS_PER_BATCH):
        pairs = np.stack(
            [
                chunk.start + lengths_to_parent_indices(counts[chunk]),
                concat_ranges(starts[chunk], counts[chunk]),
            ]
        )
        needs_check = (components[pairs[0]] != components[pairs[1]]) & ~is_candidate[
            pairs
        ].all(axis=0)
        pairs = pairs[
            :,
            needs_check
            & rule.is_met(sizes[pairs].min(axis=0), sizes[pairs].max(axis=0)),
        ]
        # Compare a pair only in its first two shared buckets. One is enough to find it, but the second
        # splits a large duplicate cluster into different blocks, which connects the blocks of the first.
        prior_collisions = np.count_nonzero(
            (band_keys[pairs[0]] == band_keys[pairs[1]]) & is_earlier_band[pairs[0]],
            axis=1,
        )
        pairs = pairs[:, prior_collisions < 2]
        likelihood = JointLikelihood(*registers[pairs], *sizes[pairs])
        is_candidate[
            pairs[:, likelihood.may_reach(rule.similarity, rule.miss_chance)]
        ] = True
    return batch.select(tiles.TILE_COLUMNS).filter(pa.array(is_candidate))


def _verify_tiles(
    batch: pa.RecordBatch, offsets: np.ndarray, rule: NearDuplicateRule
) -> pa.RecordBatch:
    """Return a spanning forest of each tile's links, verified by exact Jaccard similarity."""
    roots = np.arange(batch.num_rows)
    text_bytes = np.add.reduceat(
        pc.binary_length(batch["text"]).to_numpy().astype(np.int64), offsets[:-1]
    )
    for chunk in slice_by_weight(text_bytes, TEXT_BYTES_PER_CHUNK):
        first_row = offsets[chunk.start]
        shingle_sets = []
        for _, texts in iter_text_chunks([batch[first_row : offsets[chunk.stop]]]):
            shingles, shingle_offsets = build_shingle_sets(texts, rule.shingle_words)
            shingle_sets += np.split(shingles, shingle_offsets[1:-1])
        for start, stop in pairwise(offsets[chunk.start : chunk.stop + 1].tolist()):
            intersections = intersection_sizes(
                shingle_sets[start - first_row : stop - first_row]
            )
            unions = (
                intersections.diagonal()[:, None]
                + intersections.diagonal()
                - intersections
            )
            roots[start:stop] = start + find_local_roots(
                *np.nonzero(rule.is_met(intersections, unions)), stop - start
            )
    ids = batch["doc_id"].to_numpy()
    return pa.record_batch({"node": ids, "parent": ids[roots]}).filter(
        pa.array(ids != ids[roots])
    )


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise intersection sizes from the incidence matrix of elements shared by two or more sets."""
    sizes = np.array([len(elements) for elements in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    elements = elements[order]
    is_boundary = np.concatenate([[True], elements[1:] != elements[:-1], [True]])
    is_shared = ~(is_boundary[:-1] & is_boundary[1:])
    set_indices = lengths_to_parent_indices(sizes)[order[is_shared]]
    columns = np.cumsum(is_boundary[:-1][is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for first_col in range(
        0, columns[-1] + 1 if len(columns) else 0, _SHINGLES_PER_PRODUCT
    ):
        chunk = slice(
            *np.searchsorted(columns, [first_col, first_col + _SHINGLES_PER_PRODUCT])
        )
        incidence = np.zeros(
            (len(sets), columns[chunk][-1] - first_col + 1), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - first_col] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
