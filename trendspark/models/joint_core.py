"""Distributed training and inference for the joint forecaster's recurrent core.

The core's input is one row of sums per date. These rows are split into segments of consecutive windows, one per
task. As in the pooled forecaster, every segment starts an epoch from the same weights and the results are
averaged. Segments and seeds depend only on the calendar and the settings.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trendspark.models.array_sums import PART_SCHEMA, as_part, join_parts, sum_parts
from trendspark.models.arrow_lists import to_arrays, to_lists
from trendspark.models.epochs import EpochLog, ForecasterSettings
from trendspark.models.kernels import adam
from trendspark.models.kernels.channels import train_core
from trendspark.models.kernels.stacked_lstm import Network, Windows


def outputs(
    spark: SparkSession, core: Network, inputs: np.ndarray, settings: ForecasterSettings
) -> np.ndarray:
    """Return one row of core outputs per window of dates. Requires at least one window."""

    def forecast_segment(segment_id: int, windows: Windows) -> pa.Table:
        return as_part(segment_id, core.forecast(windows))

    bounds = _segment_bounds(len(inputs) - settings.steps, settings)
    return join_parts(
        _map_segments(spark, inputs, bounds, settings.steps, forecast_segment)
    ).reshape(-1, core.channels)


def train_epoch(
    log: EpochLog,
    state: np.ndarray,
    inputs: np.ndarray,
    curvature: np.ndarray,
    linear_terms: np.ndarray,
) -> np.ndarray:
    """Train the log's current epoch, updating ``state`` in place, and return the core's input gradient per date.

    Training uses the first ``len(linear_terms)`` windows, one per row of ``linear_terms``.
    """
    settings = log.settings
    epoch = log.n_epochs
    learning_rate = log.settings.learning_rate * log.rate_share
    bounds, (n_dates, width) = (
        _segment_bounds(len(linear_terms), settings),
        inputs.shape,
    )

    def train_segment(segment_id: int, windows: Windows) -> pa.Table:
        start = bounds[segment_id]
        stop = bounds[segment_id + 1]
        local_state = state.copy()
        n_batches = math.ceil((stop - start) / settings.batch_size)
        step_sizes = adam.compute_step_sizes(
            epoch * n_batches + 1 + np.arange(n_batches), learning_rate
        )
        core = Network(local_state[0], width, settings.units)
        rng = np.random.default_rng([settings.seed, epoch, segment_id])
        segment_grad = train_core(
            core,
            windows,
            local_state[1:],
            curvature,
            linear_terms[start:stop],
            step_sizes,
            settings.dropout,
            rng,
        )
        input_grad = np.pad(
            segment_grad, ((start, n_dates - start - len(segment_grad)), (0, 0))
        )
        return as_part(
            segment_id,
            local_state.astype(np.float64) * (stop - start) / len(linear_terms),
            input_grad,
        )

    totals = sum_parts(
        _map_segments(log.store.spark, inputs, bounds, settings.steps, train_segment),
        len(bounds) - 1,
    )
    state[...] = totals[: state.size].reshape(state.shape)
    return totals[state.size :].reshape(n_dates, width)


def _segment_bounds(n_windows: int, settings: ForecasterSettings) -> list[int]:
    n_segments = math.ceil(
        n_windows / (settings.batch_size * settings.batches_per_shard)
    )
    return [n_windows * i // n_segments for i in range(n_segments + 1)]


def _map_segments(
    spark: SparkSession,
    inputs: np.ndarray,
    bounds: list[int],
    steps: int,
    segment_fn: Callable[[int, Windows], pa.Table],
) -> DataFrame:
    """Apply ``segment_fn`` to each segment's id and windows in a separate task, and return the partial results."""
    width = inputs.shape[1]
    segments = [
        inputs[start : stop + steps].ravel() for start, stop in pairwise(bounds)
    ]
    segment_table = pa.table(
        {
            "part": pa.array(range(len(segments)), pa.int32()),
            "values": to_lists(segments),
        }
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment_id, values in zip(
                batch["part"].to_pylist(), to_arrays(batch["values"])
            ):
                yield from segment_fn(
                    segment_id, Windows([values], width, steps)
                ).to_batches()

    return (
        spark.createDataFrame(segment_table)
        .repartitionById(len(segments), "part")
        .mapInArrow(process_partition, PART_SCHEMA)
    )
