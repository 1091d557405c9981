"""Multi-probe LSH routing: selects the cells a query must probe, where a vector's cell is its hash prefix.

For a vector at angle ``t`` from a unit query, its random projection is the query's projection times ``cos t``, plus
``sin t`` times a standard normal value. The query's projections therefore give the probability that each cell contains
such a neighbour, and the least likely cells can be skipped with a known miss probability (Lv et al., 2007).
"""

import math
from dataclasses import dataclass

import numpy as np

from trendspark.llm.prefix_forest import max_angle


@dataclass(frozen=True, eq=False)
class PrefixRouter:
    """Partitions vectors of equal dimension into ``2 ** n_bits`` cells using random hyperplanes through ``centre``."""

    centre: np.ndarray
    n_bits: int
    seed: int

    def locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cell and its distance from the centre."""
        projections, norms = self._project(vectors)
        return (projections > 0) @ (1 << np.arange(self.n_bits))[::-1], norms

    def itinerary(
        self,
        queries: np.ndarray,
        radii: np.ndarray,
        norm_range: tuple[float, float],
        recall: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's probe order over all cells, and the probe count needed for ``recall`` within its radius.

        ``norm_range`` is the minimum and maximum distance of an indexed vector from the centre. Cells are sorted by the
        query's total distance to the hyperplanes separating it from them. The order is therefore independent of the
        radius, and closer vectors are even more likely to be in the first cells.
        """
        projections, norms = self._project(queries)
        angles = np.array(
            [
                max_angle(norm, radius, *norm_range)
                for norm, radius in zip(norms.tolist(), radii.tolist())
            ]
        )
        # At 90 degrees or more, the query's side of a hyperplane is no more likely than the opposite side.
        is_acute = angles < math.pi / 2
        margins = (
            projections[is_acute]
            / norms[is_acute, None]
            / np.tan(angles[is_acute, None].clip(min=1e-6))
        )
        p_below = np.vectorize(math.erfc, otypes=[float])(margins / math.sqrt(2)) / 2

        probe_costs = _reduce_over_cells(
            np.add, projections.clip(min=0), (-projections).clip(min=0)
        )
        order = np.argsort(probe_costs, axis=1, kind="stable")
        cell_probs = np.take_along_axis(
            _reduce_over_cells(np.multiply, p_below, 1 - p_below),
            order[is_acute],
            axis=1,
        )
        n_probes = np.full(len(queries), 1 << self.n_bits)
        n_probes[is_acute] -= (
            np.cumsum(cell_probs[:, :0:-1], axis=1) < 1 - recall
        ).sum(axis=1)
        return order, n_probes

    def _project(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Use a separate random stream so that these hyperplanes are independent of those in the forests.
        planes = np.random.default_rng([self.seed, 1]).standard_normal(
            (self.n_bits, len(self.centre))
        )
        centred = vectors - self.centre
        return centred @ planes.T, np.linalg.norm(centred, axis=1)


def _reduce_over_cells(
    combine: np.ufunc, if_below: np.ndarray, if_above: np.ndarray
) -> np.ndarray:
    """For each query and cell, reduce the values for the cell's side of every hyperplane with ``combine``."""
    cells = np.full((len(if_below), 1), combine.identity, float)
    for plane in reversed(range(if_below.shape[1])):
        cells = np.hstack(
            [combine(cells, side[:, plane, None]) for side in (if_below, if_above)]
        )
    return cells
