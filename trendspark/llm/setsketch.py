"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive summary of a set.

Each element samples an exponentially distributed time for every register. A register stores the minimum time
over all elements, quantized on a logarithmic scale so that earlier times map to higher levels. The sketch
of a union is the register-wise maximum, and two sets collide in a register with a probability of at least
their Jaccard similarity.
"""

import math

import numpy as np

from trendspark.llm.arrays import slice_by_weight, lengths_to_parent_indices, mix64

REGISTER_DTYPE = np.uint16
# With these values, 16 bits cover cardinalities from 1 to 10^18, and disjoint sets collide in 1 of 4000 registers.
BASE = 1.001
RATE = 20.0

_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_DRAWS_PER_ROUND = 1 << 15


def sketch_sets(
    elements: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. An empty set yields all zeros."""
    sizes = np.diff(offsets)
    first_hit_times = np.full((len(sizes), n_registers), np.inf)
    for batch in slice_by_weight(sizes + n_registers, _DRAWS_PER_ROUND):
        _update_first_hit_times(
            first_hit_times[batch],
            elements[offsets[batch.start] : offsets[batch.stop]],
            lengths_to_parent_indices(sizes[batch]),
        )
    levels = np.floor(
        1 - np.log(first_hit_times / (RATE * n_registers)) / math.log(BASE)
    )
    return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def _update_first_hit_times(
    first_hit_times: np.ndarray, elements: np.ndarray, set_indices: np.ndarray
) -> None:
    """Update ``first_hit_times`` in place by simulating a Poisson process per element that hits random registers.

    An element's first hit times are independent, exponentially distributed and generated in ascending order. Sampling
    can therefore stop once its time exceeds that of every register in its set, so a large set costs about one draw
    per element.
    """
    n_registers = first_hit_times.shape[1]
    elapsed, n_drawn = np.zeros(len(elements)), 0
    while len(elements):
        n_steps = min(max(1, _DRAWS_PER_ROUND // len(elements)), n_drawn + 1)
        bits = mix64(
            elements
            + _SPLITMIX_INCREMENT
            * np.arange(n_drawn + 1, n_drawn + n_steps + 1, dtype=np.uint64)[:, None]
        )
        times = -np.log(((bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40)
        times[0] += elapsed
        if n_steps > 1:
            times = times.cumsum(axis=0)
        registers = (bits.view(np.int64) & 0xFFFFFF) * n_registers >> 24
        np.minimum.at(
            first_hit_times.reshape(-1),
            (set_indices * n_registers + registers).ravel(),
            times.ravel(),
        )
        active = np.flatnonzero(times[-1] < first_hit_times.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        elapsed = times[-1, active]
        n_drawn = n_drawn + n_steps


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge sketches pairwise to get the sketch of each union."""
    return np.maximum(first, second)


def estimate_cardinality(registers: np.ndarray) -> np.ndarray:
    """Estimate the distinct count of each sketch, with a relative error of about 1 / sqrt(n_registers)."""
    return (1 - 1 / BASE) / (
        RATE * math.log(BASE) * (BASE ** -registers.astype(np.float64)).mean(axis=-1)
    )


class JointLikelihood:
    """Likelihood model for the Jaccard similarity of sketch pairs with known set cardinalities.

    Counting the registers where each sketch is greater gives a more precise estimate than the fraction that are equal.
    """

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_sizes: np.ndarray,
        second_sizes: np.ndarray,
    ):
        self._n_registers = first.shape[1]
        self._first_wins = np.count_nonzero(first > second, axis=1)
        self._second_wins = np.count_nonzero(first < second, axis=1)
        self._first_share = first_sizes / (first_sizes + second_sizes)

    def log(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of a Jaccard similarity."""
        u, v = self._first_share, 1 - self._first_share
        exclusive_fractions = u - v * similarity, v - u * similarity
        p_first, p_second = (
            -np.log1p(-fraction * (1 - 1 / BASE)) / math.log(BASE)
            for fraction in exclusive_fractions
        )
        counts = (
            self._first_wins,
            self._second_wins,
            self._n_registers - self._first_wins - self._second_wins,
        )
        probabilities = p_first, p_second, 1 - p_first - p_second
        return sum(
            count * np.log(np.maximum(p, 1e-12))
            for count, p in zip(counts, probabilities)
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity, using the closed form that holds as the base approaches 1."""
        u, v = self._first_share, 1 - self._first_share
        u_term = u * u * (self._n_registers - self._first_wins)
        v_term = v * v * (self._n_registers - self._second_wins)
        root = np.sqrt(
            (u_term - v_term) ** 2
            + 4 * self._first_wins * self._second_wins * (u * v) ** 2
        )
        return (u_term + v_term - root) / (2 * self._n_registers * u * v)

    def may_reach(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Return False where a likelihood-ratio test rules out a similarity of at least ``threshold``.

        The probability of wrongly rejecting a pair is at most about ``false_negative_rate``.
        """
        estimate = self.estimate()
        return (estimate >= threshold) | (
            self.log(threshold) - self.log(estimate) > math.log(false_negative_rate)
        )
