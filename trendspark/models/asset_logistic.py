"""Per-asset logistic regression, with each model fitted in the task that holds the asset's history."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.functions.numeric import floor_divide
from trendspark.models.arrow_lists import to_arrays, to_lists, with_computed_columns
from trendspark.models.histories import N_FEATURES
from trendspark.models.kernels import newton
from trendspark.models.logistic import FITTED_SCHEMA
from trendspark.operators.partitioning import spread
from trendspark.operators.splits import N_FOLDS
from trendspark.operators.tuning import CANDIDATE, Candidate, grid_literal, l1_share

# Number of training sets whose Newton steps are batched together to amortize NumPy call overhead.
_SETS_PER_BATCH = 64


class _Rows(NamedTuple):
    features: np.ndarray
    labels: np.ndarray

    def between(self, start: int, stop: int) -> "_Rows":
        return _Rows(self.features[start:stop], self.labels[start:stop])


class _FittedModels(NamedTuple):
    """Weights and objective values per training set and penalty, with each set's standardization parameters."""

    weights: np.ndarray
    objectives: np.ndarray
    means: np.ndarray
    scales: np.ndarray


def fit(histories: DataFrame) -> DataFrame:
    """Fit a model to each training history, using the hyperparameters in that row's ``CANDIDATE`` columns.

    The model columns replace the history's array columns. Single-class histories are dropped.
    """
    passthrough_cols = [
        name
        for name in histories.columns
        if name not in ("features", "labels", "blocks")
    ]
    strengths = F.array(F.col("alpha") * l1_share(), F.col("alpha") * (1 - l1_share()))
    train_df = histories.filter(
        F.array_min("labels") < F.array_max("labels")
    ).withColumn("strengths", strengths)
    return with_computed_columns(
        spread(train_df, ["asset"]),
        passthrough_cols,
        FITTED_SCHEMA,
        _fit_batch,
        _SETS_PER_BATCH,
    )


def search(
    histories: DataFrame, grid: Sequence[Candidate], n_folds: int = N_FOLDS
) -> DataFrame:
    """Return validation ``accuracy`` per asset, candidate and fold, for folds whose training rows have both classes."""
    strengths, model_of = np.unique(
        [candidate.strengths for candidate in grid], axis=0, return_inverse=True
    )
    cv_results_df = with_computed_columns(
        spread(histories, ["asset"]),
        ["asset"],
        "accuracies array<double>",
        partial(_cross_validate_batch, strengths, model_of, n_folds),
        max(1, _SETS_PER_BATCH // n_folds),
    )
    scores_df = cv_results_df.select(
        "asset", F.posexplode("accuracies").alias("place", "accuracy")
    ).dropna()
    return scores_df.withColumn(
        "candidate", F.get(grid_literal(grid), F.col("place") % len(grid))
    ).select(
        "asset",
        *(f"candidate.{name}" for name in CANDIDATE),
        floor_divide("place", len(grid)).cast("int").alias("fold"),
        "accuracy",
    )


def _histories(batch: pa.RecordBatch) -> list[_Rows]:
    return list(
        map(_Rows, to_arrays(batch["features"], N_FEATURES), to_arrays(batch["labels"]))
    )


def _fit_batch(batch: pa.RecordBatch) -> list[pa.Array]:
    models = _fit_sets(_histories(batch), np.array(to_arrays(batch["strengths"], 2)))
    return [
        batch["labels"].value_lengths().cast(pa.int64()),
        pa.array(models.objectives[:, 0]),
        pa.array(models.weights[:, 0, 0]),
        to_lists(models.weights[:, 0, 1:]),
        to_lists(models.means),
        to_lists(models.scales),
    ]


def _cross_validate_batch(
    strengths: np.ndarray, model_of: np.ndarray, n_folds: int, batch: pa.RecordBatch
) -> list[pa.Array]:
    """Return each asset's accuracies by fold and candidate, with nulls for unusable folds."""
    folds = {}
    for asset_idx, (history, blocks) in enumerate(
        zip(_histories(batch), to_arrays(batch["blocks"]))
    ):
        for fold in range(n_folds):
            start, stop = np.searchsorted(blocks, [fold, fold + 1])
            if start < stop and np.ptp(history.labels[:start]):
                folds[asset_idx, fold] = history.between(0, start), history.between(
                    start, stop
                )

    accuracies = np.full((batch.num_rows, n_folds, len(model_of)), np.nan)
    if folds:
        train_sets, validation_sets = zip(*folds.values())
        models = _fit_sets(train_sets, np.tile(strengths, (len(folds), 1, 1)))
        for fold_key, rows, (weights, _, means, scales) in zip(
            folds, validation_sets, zip(*models)
        ):
            margins = (
                weights[:, :1] + weights[:, 1:] @ ((rows.features - means) / scales).T
            )
            accuracies[fold_key] = ((margins > 0) == (rows.labels > 0)).mean(axis=1)[
                model_of
            ]
    return [to_lists(accuracies.reshape(batch.num_rows, -1))]


def _fit_sets(train_sets: Sequence[_Rows], strengths: np.ndarray) -> _FittedModels:
    """Standardize each training set independently and fit it with each of its (L1, L2) ``strengths``."""
    n_sets, n_penalties, _ = strengths.shape
    means = np.array([features.mean(axis=0) for features, _ in train_sets])
    scales = np.array(
        [
            np.where(np.ptp(features, axis=0), features.std(axis=0), 1.0)
            for features, _ in train_sets
        ]
    )
    samples = [
        newton.Sample((features - mean) / scale, labels)
        for (features, labels), mean, scale in zip(train_sets, means, scales)
    ]

    def compute_mean_loss(
        active_indices: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        set_indices, starts = np.unique(
            active_indices // n_penalties, return_index=True
        )
        groups = zip(set_indices, np.split(weights, starts[1:]))
        return np.concatenate(
            [
                samples[i].loss_sums(set_weights) / len(train_sets[i].labels)
                for i, set_weights in groups
            ]
        )

    weights, objectives = newton.minimize(
        compute_mean_loss, strengths.reshape(-1, 2), 1 + N_FEATURES
    )
    return _FittedModels(
        weights.reshape(n_sets, n_penalties, -1),
        objectives.reshape(n_sets, -1),
        means,
        scales,
    )
