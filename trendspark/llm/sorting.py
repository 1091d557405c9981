"""Sort-based grouping within a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from trendspark.llm.arrays import mix64


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative 64-bit integers in ascending order.

    Sorting values is several times faster than argsort, so positions are packed into the keys' spare bits if they fit.
    """
    position_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + position_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys << position_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << position_bits) - 1
    return packed


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows with equal values in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum integers over each run along the last axis. Runs must be non-empty."""
    return np.diff(np.cumsum(values, axis=-1).take(bounds[1:] - 1, axis=-1), prepend=0)


def iter_key_runs(
    batches: Iterable[pa.RecordBatch], *key_columns: str
) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
    """Yield ``(key, rows)`` for each run of equal integer keys. A group that spans batches yields multiple runs."""
    for batch in batches:
        keys = [batch[name].to_numpy() for name in key_columns]
        for start, stop in pairwise(run_bounds(*keys).tolist()):
            yield tuple(int(values[start]) for values in keys), batch[start:stop]


def combine_hashes(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Combine equal-length unsigned arrays into one hash per position. The order of the arrays matters."""
    combined = mix64(parts[0])
    for part in parts[1:]:
        combined = mix64(combined + part)
    return combined
