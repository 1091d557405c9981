"""Per-asset input and output channels of the joint forecaster, and training of their shared core."""

import numpy as np

from trendspark.models.kernels import adam
from trendspark.models.kernels.stacked_lstm import Network, Unrolled, Windows

_MAX_Z_SCORE = 5.0
# Ridge priors on the output weights, in days of zero observed effect: for the whole core and per asset feature.
_CORE_PRIOR_DAYS = 10
_ASSET_PRIOR_DAYS = 5
_SIGNIFICANCE_MARGIN = 1.5
# An untrained core explains nothing yet, and would get no gradient if its output weights were shrunk to zero.
_MIN_SHRINKAGE_FACTOR = 0.02


class Channel:
    """One asset's signal ``values`` at the given calendar ``ticks``.

    The targets are the signal's changes on days with a full lookback window and a previous value for the asset.
    """

    def __init__(
        self,
        ticks: np.ndarray,
        values: np.ndarray,
        centre: float,
        scale: float,
        steps: int,
    ):
        self.ticks, self._steps = ticks, steps
        self.levels = ((values - centre) / scale).clip(-_MAX_Z_SCORE, _MAX_Z_SCORE)
        self.targets = 1 + np.flatnonzero(ticks[1:] >= steps)
        lag1 = values[self.targets - 1]
        lag2 = values[np.maximum(self.targets - 2, 0)]
        self.changes = values[self.targets] - lag1
        self._own_terms = np.column_stack(
            [lag1 - centre, lag1 - lag2, np.ones(len(lag1))]
        )

    def terms(self, outputs: np.ndarray) -> np.ndarray:
        """Return the features for each target: the core's outputs, then the asset's level, slope and intercept."""
        return np.hstack([outputs[self.ticks[self.targets]], self._own_terms])

    def predicted_changes(self, outputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Predict each day's change, or NaN without a full window. The first day assumes mean level and zero slope."""
        changes = np.full(len(self.ticks), np.nan)
        changes[self.targets] = self.terms(outputs) @ weights
        if self.ticks[0] >= self._steps:
            changes[0] = np.append(outputs[self.ticks[0]], [0, 0, 1]) @ weights
        return changes

    def echo(self, factors: np.ndarray, n_lags: int, out: np.ndarray) -> None:
        """Add this asset's contribution to one step of subspace iteration on lagged covariances.

        Residuals from the asset's own features are weighted by their covariance with the lagged ``factors``
        (one row per date) and added to ``out`` at the lagged dates. Days beyond ``factors`` are ignored.
        """
        ticks = self.ticks[self.targets]
        ticks, features, changes = (
            array[ticks < len(factors)]
            for array in (ticks, self._own_terms, self.changes)
        )
        residuals = changes - features @ fit_output_weights(
            features, changes, np.empty(0)
        )
        for lag in range(1, n_lags + 1):
            out[ticks - lag] += np.outer(residuals, residuals @ factors[ticks - lag])


def fit_output_weights(
    features: np.ndarray, changes: np.ndarray, core_variances: np.ndarray
) -> np.ndarray:
    """Fit the output weights for a fixed core by ridge regression.

    James-Stein-style shrinkage keeps the core's contribution only to the extent that it beats chance.
    Otherwise the core would fit the noise of the many independent assets, masking the real dependencies.
    """
    width = len(core_variances)
    gram = features.T @ features
    moments = features.T @ changes
    ridge = _ASSET_PRIOR_DAYS * gram.diagonal() / max(len(features), 1)
    ridge[:width] = _CORE_PRIOR_DAYS * core_variances.sum()
    regularized_gram = gram + np.diag(ridge + 1e-9)
    solution = np.linalg.solve(regularized_gram, np.column_stack([moments, gram]))
    full_weights = solution[:, 0]
    influence = solution[:width, 1 : width + 1]
    baseline_weights = np.pad(
        np.linalg.solve(regularized_gram[width:, width:], moments[width:]), (width, 0)
    )

    baseline_sse, full_sse = (
        np.square(features @ weights - changes).sum()
        for weights in (baseline_weights, full_weights)
    )
    chance_gain = (
        np.trace(2 * influence - influence @ influence)
        * baseline_sse
        / max(len(features), 1)
    )
    gain = baseline_sse - full_sse
    shrinkage_factor = 1 - _SIGNIFICANCE_MARGIN * chance_gain / gain if gain > 0 else 0
    return baseline_weights + max(shrinkage_factor, _MIN_SHRINKAGE_FACTOR) * (
        full_weights - baseline_weights
    )


def train_core(
    core: Network,
    windows: Windows,
    moments: np.ndarray,
    hessian: np.ndarray,
    linear_terms: np.ndarray,
    step_sizes: np.ndarray,
    dropout: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Train one epoch on the first windows and return the gradient with respect to the core's input on each date.

    Summed over all assets, the squared error of an output ``z`` has the gradient ``hessian @ z - linear_term``,
    with one row of ``linear_terms`` per training window.
    """
    d_core_inputs = np.zeros(
        (windows.steps + len(windows.targets), core.channels), np.float32
    )
    for batch_idx, step_size in zip(
        np.array_split(rng.permutation(len(linear_terms)), len(step_sizes)), step_sizes
    ):
        unrolled = Unrolled(core, windows.steps, len(batch_idx), for_training=True)
        unrolled.draw_dropout(rng, dropout)
        d_outputs = (
            hessian @ unrolled.forward(windows.inputs(batch_idx))
            - linear_terms[batch_idx].T
        ) / len(batch_idx)
        gradient, d_inputs = unrolled.backward(d_outputs.astype(np.float32))
        for step, d_step in enumerate(d_inputs):
            d_core_inputs[batch_idx + step] += d_step.T
        adam.update(core.parameters, *moments, gradient, step_size)
    return d_core_inputs
