"""Find near-duplicate embeddings within each label using LSH and a binary code prefilter.

1. Deduplicate identical vectors, then compute a binary code and hyperplane LSH signatures for each distinct vector.
2. Bucket vectors by label and band signature. Only the codes are shuffled, and a pair remains
   a candidate if the upper confidence bound of its estimated cosine similarity reaches the threshold.
3. Fetch full vectors and compute exact cosine similarity for candidate pairs only.
4. Return link counts and spanning forest edges from each task, rather than all matching pairs.

Each pair is compared once, in the first bucket it shares. Vectors that repeatedly collide in oversized buckets form
a leader cluster (the ``crowd`` column), which is treated as a bucket that precedes all bands. A large group of
near-duplicates is therefore tiled once instead of once per band.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm import tiles
from trendspark.llm.arrays import pack_rows, unpack_rows
from trendspark.llm.binary_codes import Quantizer
from trendspark.llm.components import connected_components, find_local_roots
from trendspark.llm.hot_keys import skew_join
from trendspark.llm.sorting import run_bounds
from trendspark.llm.tiles import TILE_COLUMNS, comparison_ranges
from trendspark.llm.vectors import hyperplane_signatures, to_matrix, usable_vectors
from trendspark.models.sharing import share
from trendspark.sources.scratch import materialize

_VECTORS_PER_BATCH = 2048
_CLUSTER_BAND = -1


@dataclass(frozen=True)
class CosineRule:
    """Link vectors with the same label whose cosine similarity is at least ``cosine``, which must be positive.

    LSH bucketing and the confidence bound each miss a pair at the threshold with probability at most ``miss_chance``,
    regardless of data size. ``bucket_size`` and ``block_size`` only trade shuffle volume against computation.
    """

    cosine: float = 0.93
    miss_chance: float = 1e-6
    bucket_size: int = 256
    block_size: int = 1024
    seed: int = 0

    def hashing(self, max_label_size: int) -> tuple[int, int]:
        """Return the band count and bits per band that give buckets of about ``bucket_size`` in the largest label."""
        n_bits = min(32, max(1, (max_label_size // self.bucket_size).bit_length()))
        band_miss_prob = 1 - self.meeting_chance(n_bits)
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        ), n_bits

    def meeting_chance(self, n_bits: int) -> float:
        """Return the probability that a pair exactly at the threshold collides in a band of ``n_bits`` bits."""
        return (1 - math.acos(self.cosine) / math.pi) ** n_bits


def find_embedding_duplicate_groups(
    vectors: DataFrame, rule: CosineRule = CosineRule()
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` to other ids, ``component_id`` (the minimum reachable id) and ``kept`` per row.

    Rows with a null label, and those excluded by :func:`~trendspark.llm.vectors.usable_vectors`, have no links
    and are kept. Rows that share an id count as one vector and get the same result. Other columns are
    ignored, and empty input returns no rows. Only vectors of the same dimension are compared.
    """
    valid_df = usable_vectors(vectors.filter(F.col("label").isNotNull()), "label")
    fingerprint = F.struct(
        *(
            F.xxhash64(F.lit(half), "label", "embedding").alias(half)
            for half in ("low", "high")
        )
    )
    valid_df = materialize(
        valid_df.withColumn("fingerprint", fingerprint), "usable-vectors"
    )
    max_label_size = (
        valid_df.groupBy("label", "dimension").count().agg(F.max("count")).first()[0]
        or 0
    )
    search_cache = share(vectors.sparkSession, _SearchCache(rule, max_label_size))

    group = F.xxhash64("label", "dimension").alias("group")
    representative = F.min(
        F.struct(F.col("vec_id").alias("member"), group, "dimension", "embedding")
    )
    distinct_df = valid_df.groupBy("fingerprint").agg(
        representative.alias("first"), F.count("*").alias("copies")
    )
    distinct_df = materialize(
        _with_codes(
            distinct_df.select("fingerprint", "copies", "first.*"), search_cache
        ),
        "vector-classes",
    )
    links = materialize(
        _links(distinct_df, search_cache, rule, *rule.hashing(max_label_size)),
        "vector-links",
    )

    link_counts = links.groupBy(F.col("node").alias("member")).agg(
        F.sum("n_links").alias("to_others")
    )
    components = connected_components(links).withColumnRenamed("node", "member")
    results = distinct_df.select("fingerprint", "member", "copies").join(
        link_counts, "member", "left"
    )
    results = materialize(results.join(components, "member", "left"), "linked-classes")
    linked_df = skew_join(
        valid_df.select("vec_id", "fingerprint"), results, "fingerprint", "copies"
    )
    component = F.coalesce("parent", "member", "vec_id")
    return (
        vectors.select(F.col("vec_id").cast("long"))
        .join(linked_df, "vec_id", "left")
        .select(
            "vec_id",
            (
                F.coalesce("to_others", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
            ).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )


def _with_codes(distinct_df: DataFrame, search_cache: Broadcast) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _VECTORS_PER_BATCH):
                for search, rows in search_cache.value.by_dimension(
                    batch.slice(start, _VECTORS_PER_BATCH)
                ):
                    yield search.encode(rows)

    return distinct_df.mapInArrow(
        encode,
        distinct_df.withColumns({"code": F.lit(b""), "sides": F.lit(b"")}).schema,
    )


def _links(
    distinct_df: DataFrame,
    search_cache: Broadcast,
    rule: CosineRule,
    n_bands: int,
    n_bits: int,
) -> DataFrame:
    """Return one row per tile and linked vector: ``node``, its ``n_links`` in that tile and a connected ``parent``."""

    def run_step(
        step: Callable[..., pa.RecordBatch], rows: pa.RecordBatch, _: np.ndarray
    ) -> pa.RecordBatch:
        groups = search_cache.value.by_dimension(rows)
        return pa.concat_batches(
            [
                step(search, batch, run_bounds(batch["tile"].to_numpy()))
                for search, batch in groups
            ]
        )

    buckets = materialize(
        tiles.shared_buckets(
            distinct_df, "sides", n_bands, _signature_dtype(n_bits).itemsize, "group"
        ),
        "buckets",
    )
    is_oversized = F.col("size") > rule.block_size
    tiled_df = tiles.assign_tiles(buckets.filter(~is_oversized), F.lit(0), F.lit([0]))
    oversized_df = buckets.filter(is_oversized)
    if oversized_df.isEmpty():
        distinct_df = distinct_df.withColumn("crowd", F.col("member"))
    else:
        clusters = materialize(
            _assign_leader_clusters(
                oversized_df, n_bands * rule.meeting_chance(n_bits) / 2
            ),
            "crowds",
        )
        cluster_id = F.coalesce("crowd", "member")
        distinct_df = distinct_df.join(clusters, "member", "left").withColumn(
            "crowd", cluster_id
        )
        oversized_df = oversized_df.join(clusters, "member", "left").withColumn(
            "component", cluster_id
        )
        cross_cluster_tiles = tiles.build_cross_component_tiles(
            materialize(oversized_df, "overfull-buckets"), rule.block_size
        )
        tiled_df = tiled_df.unionByName(cross_cluster_tiles).unionByName(
            _build_cluster_tiles(clusters, rule.block_size)
        )

    encoded_df = tiled_df.join(
        distinct_df.select("member", "crowd", "dimension", "code", "sides"), "member"
    )
    candidates = tiles.map_tiles(
        encoded_df, partial(run_step, _Search.screen), tiles.TILE_SCHEMA
    )
    candidate_vectors = candidates.join(
        distinct_df.drop("fingerprint", "group"), "member"
    )
    return tiles.map_tiles(
        candidate_vectors,
        partial(run_step, _Search.verify),
        "node bigint, parent bigint, n_links bigint",
    )


def _assign_leader_clusters(
    oversized_df: DataFrame, min_collisions: float
) -> DataFrame:
    """Assign each ``member`` to the leader (``crowd``) it collides with most, given at least ``min_collisions``.

    A bucket's leader is the member with the smallest hash. All links are found regardless of cluster assignment.
    A leader collides with itself at least as often as any follower collides with it, so it is also in the output.
    Members missing from the output can therefore use their own id as a singleton cluster id.
    """
    leader = F.min_by("member", F.xxhash64("member")).alias("crowd")
    leaders = materialize(
        oversized_df.groupBy("bucket").agg(leader, F.count("*").alias("size")),
        "bucket-leaders",
    )
    member_leaders = skew_join(
        oversized_df.select("bucket", "member"), leaders, "bucket", "size"
    )
    collisions = (
        member_leaders.groupBy("member", "crowd")
        .count()
        .filter(F.col("count") >= min_collisions)
    )
    return collisions.groupBy("member").agg(
        F.max_by("crowd", F.struct("count", "crowd")).alias("crowd")
    )


def _build_cluster_tiles(clusters: DataFrame, block_size: int) -> DataFrame:
    """Build tiles that cover every pair within each cluster."""
    members = skew_join(
        clusters,
        materialize(clusters.groupBy("crowd").count(), "crowd-sizes"),
        "crowd",
        "count",
    )
    members = members.withColumns(
        {"bucket": F.xxhash64("crowd"), "band": F.lit(_CLUSTER_BAND)}
    )
    n_blocks = F.ceil(F.col("count") / block_size)
    return tiles.assign_tiles(
        members, tiles.random_block(n_blocks), F.sequence(F.lit(0), n_blocks - 1)
    )


def _signature_dtype(n_bits: int) -> np.dtype:
    return np.min_scalar_type((1 << n_bits) - 1)


class _SearchCache:
    """Cache of one ``_Search`` per vector dimension, built lazily from the seed on each worker."""

    def __init__(self, rule: CosineRule, max_label_size: int):
        self._rule = rule
        self._largest_label = max_label_size
        self._made = {}

    def by_dimension(
        self, rows: pa.RecordBatch
    ) -> Iterator[tuple["_Search", pa.RecordBatch]]:
        dimensions = rows["dimension"].to_numpy()
        for dimension in np.unique(dimensions).tolist():
            if dimension not in self._made:
                self._made[dimension] = _Search(
                    self._rule, dimension, self._largest_label
                )
            yield self._made[dimension], rows.filter(pa.array(dimensions == dimension))


class _Search:
    """Encodes, screens and verifies vectors of one dimension using a random rotation and random hyperplanes."""

    def __init__(self, rule: CosineRule, dimension: int, max_label_size: int):
        rng = np.random.default_rng(rule.seed)
        self._rule = rule
        self._quantizer = Quantizer(dimension, rng)
        self._planes = rng.standard_normal((*rule.hashing(max_label_size), dimension))

    def encode(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        scaled, norms = _rescale_vectors(rows)
        unit_vectors = scaled / norms[:, None]
        rows = rows.append_column(
            "code", pack_rows(self._quantizer.encode(unit_vectors)[:, None])
        )
        n_bits = self._planes.shape[1]
        signatures = hyperplane_signatures(unit_vectors, self._planes) >> (32 - n_bits)
        return rows.append_column(
            "sides", pack_rows(signatures.astype(_signature_dtype(n_bits)))
        )

    def _pairs_in_play(
        self, rows: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each tile with the row pairs that first collide in it and pass the confidence bound, if any."""
        cluster_ids = rows["crowd"].to_numpy()
        bands = rows["band"].to_numpy()
        signatures = unpack_rows(rows["sides"], _signature_dtype(self._planes.shape[1]))
        codes = unpack_rows(rows["code"], self._quantizer.record)[:, 0]
        sign_vectors = self._quantizer.corrected_corners(codes)
        quantized = self._quantizer.rounded_vectors(codes)
        sign_variances, quantized_variances = self._quantizer.error_variances(
            codes, self._rule.cosine
        )
        margin_scales = (
            math.sqrt(-2 * math.log(self._rule.miss_chance)) / codes["factor"]
        )
        range_starts, counts = comparison_ranges(rows, offsets)
        for start, stop in pairwise(offsets.tolist()):
            left = slice(start, start + np.count_nonzero(counts[start:stop]))
            right = slice(range_starts[start], stop)
            margins = margin_scales[left, None] * np.sqrt(
                sign_variances[left, None] + quantized_variances[right]
            )
            is_candidate = (
                sign_vectors[left] @ quantized[right].T + margins >= self._rule.cosine
            )
            is_candidate &= np.arange(right.start, stop) >= range_starts[left, None]
            if bands[start] != _CLUSTER_BAND:
                is_candidate &= cluster_ids[left, None] != cluster_ids[right]
            if not is_candidate.any():
                continue
            pairs = np.argwhere(is_candidate) + (left.start, right.start)
            for earlier_band in range(bands[start]):
                pairs = pairs[
                    signatures[pairs[:, 0], earlier_band]
                    != signatures[pairs[:, 1], earlier_band]
                ]
            if len(pairs):
                yield slice(start, stop), pairs

    def screen(self, rows: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        is_candidate = np.zeros(rows.num_rows, bool)
        for _, pairs in self._pairs_in_play(rows, offsets):
            is_candidate[pairs] = True
        return rows.select(TILE_COLUMNS).filter(pa.array(is_candidate))

    def verify(self, rows: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        ids = rows["member"].to_numpy()
        copies = rows["copies"].to_numpy()
        scaled, norms = _rescale_vectors(rows)
        roots = np.arange(len(ids))
        n_links = np.zeros(len(ids), np.int64)
        for tile, pairs in self._pairs_in_play(rows, offsets):
            cosines = [
                np.einsum("ij,ij->i", *scaled[chunk.T]) / norms[chunk].prod(axis=1)
                for chunk in np.array_split(pairs, len(pairs) // _VECTORS_PER_BATCH + 1)
            ]
            pairs = pairs[np.concatenate(cosines) >= self._rule.cosine]
            np.add.at(n_links, pairs.ravel(), copies[pairs[:, ::-1]].ravel())
            roots[tile] = tile.start + find_local_roots(
                *(pairs.T - tile.start), tile.stop - tile.start
            )
        return pa.record_batch(
            {"node": ids, "parent": ids[roots], "n_links": n_links}
        ).filter(pa.array(n_links > 0))


def _rescale_vectors(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms after scaling by powers of two, which is exact and prevents overflow."""
    vectors = to_matrix(rows["embedding"])
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    return scaled, np.linalg.norm(scaled, axis=1)
