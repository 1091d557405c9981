"""An LSH forest over one shard of vectors (Bawa et al., 2005).

Each tree is a sorted array of long hash signatures, so the vectors that share a prefix with a query form a contiguous
range. A search starts at the longest matching prefix in any tree, then shortens the prefix in all trees in lockstep.
It stops once any vector closer than the current results would have been found with high probability
(Aumüller et al., 2019), so recall does not depend on the size or clustering of the data.
"""

import math

import numpy as np

from trendspark.llm.arrays import concat_ranges
from trendspark.llm.vectors import hyperplane_signatures

HASH_BITS = 32
_VECTORS_PER_BATCH = 512


class PrefixForest:
    """An approximate Euclidean nearest-neighbour index over ``vectors`` with unique ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, n_trees: int, seed: int):
        self._ids, self._vectors = ids, vectors
        self._planes = np.random.default_rng(seed).standard_normal(
            (n_trees, HASH_BITS, vectors.shape[1])
        )
        # Hyperplanes through the centroid split the data evenly, and centring does not change distances.
        self._centre = vectors.mean(axis=0)
        norms = np.linalg.norm(vectors - self._centre, axis=1)
        self._shortest = float(norms.min())
        self._longest = float(norms.max())

        # Prefix each signature with its tree index so that the whole forest is one sorted array.
        self._tree_marks = np.arange(n_trees, dtype=np.int64) << HASH_BITS
        keys = np.empty((n_trees, len(ids)), np.int64)
        for start in range(0, len(ids), _VECTORS_PER_BATCH):
            keys[:, start : start + _VECTORS_PER_BATCH] = self._keys_of(
                vectors[start : start + _VECTORS_PER_BATCH]
            ).T
        self._rows = np.concatenate(
            [np.argsort(tree).astype(np.int32) for tree in keys]
        )
        keys.sort(axis=1)
        self._keys = keys.ravel()

    def search(
        self,
        query: np.ndarray,
        query_id: int,
        k: int,
        recall: float,
        radius: float = math.inf,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and distances of the ``k`` nearest vectors found, and the number of vectors scored.

        Results exclude ``query_id`` and are sorted by distance, then by id. If ``k`` neighbours are already known
        within some ``radius``, passing it lets the search stop earlier; vectors beyond it are not returned.
        """
        keys = self._keys_of(query[None])[0]
        query_norm = float(np.linalg.norm(query - self._centre))
        starts = stops = np.searchsorted(self._keys, keys)
        adjacent_keys = self._keys[
            np.stack([starts - 1, starts]).clip(0, len(self._keys) - 1)
        ]
        min_shift = min(HASH_BITS, int((adjacent_keys ^ keys).min()).bit_length())

        seen = self._ids == query_id
        best_ids = np.empty(0, np.int64)
        distances = np.empty(0)
        n_scored = 0
        for shift in range(min_shift, HASH_BITS + 1):
            prefixes = keys >> shift << shift
            lows, highs = np.searchsorted(
                self._keys, [prefixes, prefixes + (1 << shift)]
            )
            matched = np.zeros(len(seen), bool)
            matched[
                self._rows[
                    concat_ranges(
                        np.append(lows, stops), np.append(starts - lows, highs - stops)
                    )
                ]
            ] = True
            new_rows = np.flatnonzero(matched & ~seen)
            seen[new_rows], starts, stops = True, lows, highs

            n_scored += len(new_rows)
            best_ids = np.append(best_ids, self._ids[new_rows])
            distances = np.append(distances, self._distances(new_rows, query))
            if len(best_ids) >= k:
                radius = min(radius, float(np.partition(distances, k - 1)[k - 1]))
            best_ids = best_ids[distances <= radius]
            distances = distances[distances <= radius]
            collision_prob = (
                1
                - max_angle(query_norm, radius, self._shortest, self._longest) / math.pi
            )
            if (1 - collision_prob ** (HASH_BITS - shift)) ** len(keys) < 1 - recall:
                break
        order = np.lexsort((best_ids, distances))[:k]
        return best_ids[order], distances[order], n_scored

    def _keys_of(self, vectors: np.ndarray) -> np.ndarray:
        return self._tree_marks | hyperplane_signatures(
            vectors - self._centre, self._planes
        )

    def _distances(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute Euclidean distances to ``query`` in batches that fit in the CPU cache."""
        squared_distances = np.empty(len(rows))
        for start in range(0, len(rows), _VECTORS_PER_BATCH):
            diffs = self._vectors.take(rows[start : start + _VECTORS_PER_BATCH], axis=0)
            diffs -= query
            squared_distances[start : start + _VECTORS_PER_BATCH] = np.square(
                diffs, out=diffs
            ).sum(axis=1)
        return np.sqrt(squared_distances)


def max_angle(norm: float, radius: float, min_norm: float, max_norm: float) -> float:
    """Return the maximum angle between a vector of this ``norm`` and any within ``radius`` whose norm is in range."""
    # The neighbour norm that maximizes the angle at the given distance.
    other_norm = min(
        max(math.sqrt(max(norm * norm - radius * radius, 0)), min_norm), max_norm
    )
    if not 0 < norm * other_norm < math.inf:
        return math.pi
    cosine = (norm * norm + other_norm * other_norm - radius * radius) / (
        2 * norm * other_norm
    )
    return math.acos(min(cosine, 1)) if cosine > -1 else math.pi
