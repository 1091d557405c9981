"""A stacked LSTM with a shared core and one input and output channel per asset, for any number of assets.

Each asset's input and output weights are stored as a table row. The recurrent core's input on a date is the sum
over assets of level times input weights, and its training target comes from a similar sum of errors times output
weights. No task therefore holds all assets: each processes its own partition, and only the core and these
per-date sums are transferred. Their size depends only on the calendar and the settings. The core itself runs
in tasks partitioned by date range.

Each epoch trains the core by backpropagation, updates each asset's input weights with the backpropagated
gradient, and solves for its output weights. The output layer also uses the asset's last level and slope, which
a fixed-width core could not encode for every asset (as in Lai et al., 2018). The last 10% of the training
dates are held out to check convergence and select the best epoch.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.models import joint_core
from trendspark.models.array_sums import PART_SCHEMA, as_part, sum_parts
from trendspark.models.arrow_lists import to_arrays, to_lists, with_computed_columns
from trendspark.models.epochs import EpochLog, ForecasterSettings
from trendspark.models.kernels import adam
from trendspark.models.kernels.channels import Channel, fit_output_weights
from trendspark.models.kernels.stacked_lstm import Network
from trendspark.operators.calendar import trading_calendar, with_calendar_clock
from trendspark.operators.partitioning import hash_bucket
from trendspark.operators.sequences import collect_ordered_arrays
from trendspark.operators.series import CALENDAR_CLOCK
from trendspark.sources.batches import BatchTable
from trendspark.sources.scratch import materialize

INPUTS = BatchTable("inputs")

_MIN_TASKS = 4
_HOLDOUT_FRACTION = 0.1
_MAX_LEADS = 8
_LEAD_LAGS = 3
_LEAD_ITERATIONS = 4
# Relative to the input weights' initial standard deviation. Large because they are updated only once per epoch.
_INPUT_LEARNING_RATE = 0.2
_INPUT_KEYS = ["asset", "centre", "scale"]
_INPUT_STATE = ("in_weights", "momentum", "energy")
_INPUT_SCHEMA = ", ".join(f"{name} array<float>" for name in _INPUT_STATE)


class JointModel(NamedTuple):
    """The shared core and a table of ``centre``, ``scale``, ``in_weights`` and ``out_weights`` per ``asset``."""

    core: Network
    channels: DataFrame


def train(signals: DataFrame, log: EpochLog) -> JointModel | None:
    """Run the log's pending epochs on valid signals. Return None unless there are more dates than one window."""
    settings = log.settings
    dataset = _SignalDataset(signals, log.settings)
    if dataset.n_windows < 1:
        return None
    n_train = dataset.n_windows - int(dataset.n_windows * _HOLDOUT_FRACTION)

    def load_state_before(epoch: int) -> tuple[np.ndarray, DataFrame]:
        inputs = (
            log.store.read_batch(INPUTS, epoch - 1)
            if epoch
            else dataset.initial_inputs(n_train)
        )
        return (
            log.state_before(epoch, dataset.width),
            dataset.with_weights(inputs).persist(),
        )

    state, assets = load_state_before(log.n_epochs)
    core = Network(state[0], dataset.width, settings.units)
    core_inputs = dataset.core_inputs(assets)
    _, *gradient_terms = dataset.demands(
        assets, dataset.core_outputs(core, core_inputs), n_train
    )
    for epoch in log.pending():
        d_core_inputs = joint_core.train_epoch(log, state, core_inputs, *gradient_terms)
        inputs = log.store.write(
            INPUTS,
            epoch,
            dataset.stepped_inputs(assets, d_core_inputs, epoch, log.rate_share),
        )
        assets.unpersist()
        assets = dataset.with_weights(inputs).persist()
        core_inputs = dataset.core_inputs(assets)
        loss, *gradient_terms = dataset.demands(
            assets, dataset.core_outputs(core, core_inputs), n_train
        )
        log.record(loss, state)
    assets.unpersist()

    state, assets = load_state_before(log.best_epoch + 1)
    core = Network(state[0], dataset.width, settings.units)
    outputs = dataset.core_outputs(core, dataset.core_inputs(assets))
    return JointModel(core, dataset.fitted_channels(assets.unpersist(), outputs))


def forecast(
    signals: DataFrame, model: JointModel, settings: ForecasterSettings
) -> DataFrame:
    """Return ``previous``, ``target`` and ``forecast`` for each known asset and date with a full lookback window."""
    dataset = _SignalDataset(signals, settings)
    steps = settings.steps
    assets = dataset.with_weights(model.channels)
    outputs = np.empty((0, dataset.width))
    if dataset.n_windows > 0 and not assets.isEmpty():
        outputs = dataset.core_outputs(model.core, dataset.core_inputs(assets))
    aligned_outputs = _align_to_calendar(outputs, steps)

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        channels = zip(_iter_channels(batch, steps), to_arrays(batch["out_weights"]))
        return [
            to_lists(
                [
                    channel.predicted_changes(aligned_outputs, weights)
                    for channel, weights in channels
                ]
            )
        ]

    predicted = with_computed_columns(
        assets, ["asset", "centre", "dates", "values"], "changes array<double>", predict
    )
    previous = F.array_prepend("values", F.lit(None).cast("double")).alias("previous")
    daily = predicted.select(
        "asset",
        "centre",
        F.inline(F.arrays_zip("dates", previous, "values", "changes")),
    )
    columns = (
        "dates AS trade_date",
        "previous",
        "values AS target",
        "coalesce(previous, centre) + changes AS forecast",
    )
    return daily.filter(F.isnotnull("changes")).selectExpr("asset", *columns)


class _SignalDataset:
    """Signals materialized as one row per asset on a shared calendar, with the distributed passes over them."""

    def __init__(self, signals: DataFrame, settings: ForecasterSettings):
        calendar = materialize(trading_calendar(signals), "calendar")
        array_columns = {
            "ticks": F.col(CALENDAR_CLOCK.tick),
            "values": F.col("signal_value"),
        }
        self._histories = materialize(
            collect_ordered_arrays(
                with_calendar_clock(signals, calendar), ["asset"], array_columns
            ),
            "histories",
        )
        self._settings = settings
        self.width = settings.units[0]
        self._n_dates, self._n_assets = calendar.count(), self._histories.count()
        self.n_windows = self._n_dates - settings.steps
        self._n_tasks = max(
            _MIN_TASKS, math.ceil(self._n_assets / settings.assets_per_task)
        )
        self._input_spread = max(self._n_assets, 1) ** -0.5

    def with_weights(self, weights: DataFrame) -> DataFrame:
        """Join each asset's history to its weights, partitioned and sorted so that sums are deterministic."""
        assets = self._histories.join(weights, "asset").withColumn(
            "part", hash_bucket(["asset"], self._n_tasks)
        )
        return assets.repartitionById(self._n_tasks, "part").sortWithinPartitions(
            "asset"
        )

    def initial_inputs(self, n_train: int) -> DataFrame:
        """Initialize input weights randomly, except for a few columns that span the strongest leading assets.

        With random weights alone, one leading asset among many would be too weak a signal for gradient descent.
        """
        steps = self._settings.steps
        seed = self._settings.seed
        width = self.width
        init_std = self._input_spread
        assets = self.with_weights(
            with_computed_columns(
                self._histories,
                ["asset"],
                "centre double, scale double",
                _compute_scaling_stats,
            )
        )
        basis = self._leading_echoes(assets.persist(), n_train)

        def init_weights(batch: pa.RecordBatch) -> list[pa.Array]:
            rngs = (
                np.random.default_rng([seed, key % 2**64])
                for key in batch["key"].to_pylist()
            )
            weights = np.float32([rng.normal(0, init_std, width) for rng in rngs])
            weights[:, : basis.shape[1]] = [
                channel.levels @ basis[channel.ticks]
                for channel in _iter_channels(batch, steps)
            ]
            return [to_lists(weights), *[to_lists(np.zeros_like(weights))] * 2]

        keyed = assets.unpersist().withColumn("key", F.xxhash64("asset"))
        return with_computed_columns(keyed, _INPUT_KEYS, _INPUT_SCHEMA, init_weights)

    def _leading_echoes(self, assets: DataFrame, n_train: int) -> np.ndarray:
        """Return a per-date basis that projects an asset's levels to its weights in unit-variance leading factors."""
        steps = self._settings.steps
        shape = (self._n_dates, min(_MAX_LEADS, -(-self.width // 2), self._n_dates))

        def accumulate_factors(
            basis: np.ndarray, batch: pa.RecordBatch, factors: np.ndarray
        ) -> None:
            for channel in _iter_channels(batch, steps):
                factors[channel.ticks] += np.outer(
                    channel.levels, channel.levels @ basis[channel.ticks]
                )

        def accumulate_basis(
            factors: np.ndarray, batch: pa.RecordBatch, basis: np.ndarray
        ) -> None:
            for channel in _iter_channels(batch, steps):
                channel.echo(factors[: steps + n_train], min(steps, _LEAD_LAGS), basis)

        basis = np.random.default_rng(self._settings.seed).standard_normal(shape)
        (factors,) = self._totals(assets, partial(accumulate_factors, basis), shape)
        for _ in range(_LEAD_ITERATIONS):
            basis = np.linalg.qr(
                *self._totals(assets, partial(accumulate_basis, factors), shape)
            ).Q
            (factors,) = self._totals(assets, partial(accumulate_factors, basis), shape)
        # With fewer assets than factors, the extra factors have zero variance. Floor the divisor to avoid amplifying them.
        return basis / np.maximum(factors.std(axis=0), 1e-3 * factors.std() or 1.0)

    def stepped_inputs(
        self, assets: DataFrame, d_core_inputs: np.ndarray, epoch: int, lr_scale: float
    ) -> DataFrame:
        steps = self._settings.steps
        step_size = adam.compute_step_sizes(
            np.array(epoch + 1), _INPUT_LEARNING_RATE * self._input_spread * lr_scale
        )

        def update_weights(batch: pa.RecordBatch) -> list[pa.Array]:
            state = [np.array(to_arrays(batch[name])) for name in _INPUT_STATE]
            gradient = [
                channel.levels @ d_core_inputs[channel.ticks]
                for channel in _iter_channels(batch, steps)
            ]
            adam.update(*state, np.float32(gradient), step_size)
            return list(map(to_lists, state))

        return with_computed_columns(assets, _INPUT_KEYS, _INPUT_SCHEMA, update_weights)

    def core_inputs(self, assets: DataFrame) -> np.ndarray:
        steps = self._settings.steps

        def accumulate(batch: pa.RecordBatch, inputs: np.ndarray) -> None:
            for channel, weights in zip(
                _iter_channels(batch, steps), to_arrays(batch["in_weights"])
            ):
                inputs[channel.ticks] += np.outer(channel.levels, weights)

        (inputs,) = self._totals(assets, accumulate, (self._n_dates, self.width))
        return inputs.astype(np.float32)

    def core_outputs(self, core: Network, inputs: np.ndarray) -> np.ndarray:
        return joint_core.outputs(
            self._histories.sparkSession, core, inputs, self._settings
        )

    def demands(
        self, assets: DataFrame, outputs: np.ndarray, n_train: int
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss with fitted output weights, plus the Hessian and linear terms used to train the core.

        The loss is the squared error after the first ``n_train`` windows, relative to a no-change baseline.
        """
        steps = self._settings.steps
        variances = outputs[:n_train].var(axis=0)
        aligned_outputs = _align_to_calendar(outputs, steps)

        def accumulate(
            batch: pa.RecordBatch,
            hessian: np.ndarray,
            gradients: np.ndarray,
            sse: np.ndarray,
        ) -> None:
            for channel in _iter_channels(batch, steps):
                features = channel.terms(aligned_outputs)
                window_idx = channel.ticks[channel.targets] - steps
                is_train = window_idx < n_train
                weights = fit_output_weights(
                    features[is_train], channel.changes[is_train], variances
                )
                errors = features @ weights - channel.changes
                core_weights = weights[: len(variances)]
                hessian += np.outer(core_weights, core_weights)
                gradients[window_idx[is_train]] += np.outer(
                    errors[is_train], core_weights
                )
                sse += (
                    np.array([is_train, ~is_train])
                    @ np.square([errors, channel.changes]).T
                )

        shapes = (self.width, self.width), (n_train, self.width), (2, 2)
        hessian, gradients, (train_sse, holdout_sse) = self._totals(
            assets, accumulate, *shapes
        )
        error, baseline = holdout_sse if holdout_sse[1] else train_sse
        daily_baseline = train_sse[1] / n_train or 1.0
        linear_terms = outputs[:n_train] @ hessian - gradients
        return (
            error / (baseline or 1.0),
            hessian / daily_baseline,
            linear_terms / daily_baseline,
        )

    def fitted_channels(self, assets: DataFrame, outputs: np.ndarray) -> DataFrame:
        steps = self._settings.steps
        variances = outputs.var(axis=0)
        aligned_outputs = _align_to_calendar(outputs, steps)

        def fit(batch: pa.RecordBatch) -> list[pa.Array]:
            channels = _iter_channels(batch, steps)
            return [
                to_lists(
                    [
                        fit_output_weights(
                            channel.terms(aligned_outputs), channel.changes, variances
                        )
                        for channel in channels
                    ]
                )
            ]

        return with_computed_columns(
            assets,
            ["asset", "centre", "scale", "in_weights"],
            "out_weights array<double>",
            fit,
        )

    def _totals(
        self,
        assets: DataFrame,
        accumulate: Callable[..., None],
        *shapes: tuple[int, int],
    ) -> list[np.ndarray]:
        """Sum over all assets into arrays of the given shapes, calling ``accumulate`` on each batch."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = [np.zeros(shape) for shape in shapes]
            partition_id = None
            for batch in batches:
                accumulate(batch, *totals)
                partition_id = batch["part"][0].as_py()
            if partition_id is not None:
                yield from as_part(partition_id, *totals).to_batches()

        flat_totals = sum_parts(
            assets.mapInArrow(sum_partition, PART_SCHEMA), self._n_tasks
        )
        chunks = np.split(
            flat_totals, np.cumsum([math.prod(shape) for shape in shapes])
        )
        return [chunk.reshape(shape) for chunk, shape in zip(chunks, shapes)]


def _compute_scaling_stats(batch: pa.RecordBatch) -> list[pa.Array]:
    values = to_arrays(batch["values"])
    return [
        pa.array([series.mean() for series in values]),
        pa.array([series.std() if np.ptp(series) else 1.0 for series in values]),
    ]


def _iter_channels(batch: pa.RecordBatch, steps: int) -> Iterator[Channel]:
    histories = to_arrays(batch["ticks"]), to_arrays(batch["values"])
    for row in zip(*histories, batch["centre"].to_pylist(), batch["scale"].to_pylist()):
        yield Channel(*row, steps)


def _align_to_calendar(outputs: np.ndarray, steps: int) -> np.ndarray:
    """Index the core's outputs by calendar tick, zero-padding the first window's dates, which have no output."""
    return np.pad(outputs, ((steps, 0), (0, 0)))
