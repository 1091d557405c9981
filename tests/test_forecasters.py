"""Tests for the stacked LSTM jobs: holdout accuracy and behavior without training data."""

import datetime
import math
import re
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import odd_tables
from tests.brute_force import datasets
from tests.brute_force import formulas as f
from tests.comparing import collect_rows
from trendspark.operators.sequences import build_sequence_segments
from trendspark.plans import models
from trendspark.sources.tables import FORECASTER_LAYERS, SPLIT_SIGNALS


def mean_squared_error(rows, forecasts):
    return np.mean((f.column(rows, "target") - forecasts) ** 2)


def test_forecaster_beats_naive_baseline(spark, medium):
    rows = collect_rows(models.signal_forecast_study(spark, medium.folder))
    test_set = f.group_rows(datasets.sequence_windows(medium), "split")["test"]
    assert len(rows) == len(test_set)
    naive_mse = mean_squared_error(test_set, [window["seq"][-1] for window in test_set])
    assert mean_squared_error(rows, f.column(rows, "forecast")) < naive_mse

    train_set = f.group_rows(datasets.sequence_windows(medium), "split")["train"]
    x_train, x_test = (
        np.array([[*window["seq"][-2:], 1] for window in windows])
        for windows in (train_set, test_set)
    )
    linear_mse = mean_squared_error(
        test_set, x_test @ np.linalg.lstsq(x_train, f.column(train_set, "target"))[0]
    )
    assert mean_squared_error(rows, f.column(rows, "forecast")) < 1.1 * linear_mse


def write_universe(path, series, n_train):
    rows = [
        (
            asset,
            datetime.date(2015, 1, 1) + datetime.timedelta(day),
            "train" if day < n_train else "test",
            value,
        )
        for asset, values in series.items()
        for day, value in enumerate(values.tolist())
    ]
    return odd_tables.write_table(path, "split_signals", rows)


def test_joint_forecaster_learns_cross_asset_dependencies(spark, medium):
    rows = collect_rows(
        models.linked_signal_forecaster(spark, medium.folder).dropna(subset="previous")
    )
    assert (
        mean_squared_error(rows, f.column(rows, "forecast"))
        < mean_squared_error(rows, f.column(rows, "previous")) / 2
    )


def test_returns_no_forecasts_without_training_windows(spark, odd, tmp_path):
    test_rows = [row for row in odd.rows("split_signals") if row["split"] == "test"]
    folder = odd_tables.write_folder(tmp_path, {"split_signals": test_rows})
    assert models.signal_forecast_study(spark, folder).isEmpty()
    assert models.joint_signal_forecaster(spark, folder).isEmpty()
