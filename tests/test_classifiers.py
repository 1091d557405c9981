"""Tests for the stateful LSTM jobs: holdout performance, data leakage and restarts."""

from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tests.brute_force import backtests, datasets
from tests.brute_force import formulas as f
from tests.brute_force.tables import FEATURES
from tests.comparing import collect_rows
from trendspark.jobs.asset_study import FAMILIES
from trendspark.jobs.datasets import ModelRun
from trendspark.models.histories import build_training_histories
from trendspark.operators import market, signals
from trendspark.operators.splits import with_asset_split
from trendspark.plans import models
from trendspark.sources.tables import DAILY_RETURNS, LSTM_CLASSIFIERS


def probabilities(model, rows):
    return f.sigmoid(
        f.lstm_hidden_states(model, datasets.feature_matrix(rows))
        @ model["out_weights"]
        + model["out_bias"]
    )


def expected_comparison(tables, trades):
    portfolio_rows = f.group_rows(backtests.portfolio_return(tables), "variant")[
        "same_day"
    ][-831:]
    recent_trades = [
        row for row in trades if row["trade_date"] >= portfolio_rows[0]["trade_date"]
    ]
    for asset_trades in f.group_rows(
        recent_trades, "asset", order="trade_date"
    ).values():
        rule_rows = [
            row
            for row in portfolio_rows
            if row["trade_date"] >= asset_trades[0]["trade_date"]
        ]
        rule_growth = dict(
            zip(
                (row["trade_date"] for row in rule_rows),
                f.growth(f.column(rule_rows, "port_ret")),
            )
        )
        for row, model_growth in zip(
            asset_trades, f.growth(f.column(asset_trades, "strat_ret"))
        ):
            yield row | {
                "model_cum_ret": model_growth - 1,
                "rule_cum_ret": rule_growth[row["trade_date"]] - 1,
            }


def make_split_df(spark, rows):
    return with_asset_split(
        spark.createDataFrame(
            pd.DataFrame(rows)[["asset", "trade_date", *FEATURES, "label"]]
        )
    )


def test_direction_classifier_holdout_auc(spark, medium):
    rows = collect_rows(models.lstm_direction_study(spark, medium.folder))
    assert f.auc(f.column(rows, "label"), f.column(rows, "probability")) > 0.85


def test_sequence_classifier_fold_sizes_and_validation_accuracy(spark, medium):
    rows = collect_rows(models.sequence_classifier_search(spark, medium.folder))
    expected_sizes = {
        (asset, fold): tuple(map(len, splits))
        for asset, feature_rows in medium.features.items()
        for fold, splits in enumerate(
            datasets.time_series_folds(datasets.training_rows(feature_rows))
        )
    }
    assert {
        (row["asset"], row["fold"]): (row["n_train"], row["n_valid"]) for row in rows
    } == expected_sizes
    later_folds = [row for row in rows if row["fold"] >= 4]
    assert (
        np.average(
            f.column(later_folds, "accuracy"), weights=f.column(later_folds, "n_valid")
        )
        > 0.75
    )


def test_tuned_classifier_accuracy_and_chosen_asset_auc(spark, medium):
    best_models = collect_rows(
        models.tune_sequence_classifiers(spark, medium.folder).where("chosen")
    )
    assert (
        np.average(
            f.column(best_models, "test_accuracy"),
            weights=f.column(best_models, "n_test"),
        )
        > 0.75
    )
    rows = collect_rows(models.chosen_asset_study(spark, medium.folder))
    assert all(
        f.auc(f.column(rows, "label"), f.column(rows, f"{family}_probability")) > 0.8
        for family in FAMILIES
    )


def test_holdout_auc_for_both_look_back_windows(spark, medium):
    for model_rows in f.group_rows(
        collect_rows(models.look_back_study(spark, medium.folder)), "look_back"
    ).values():
        labels = [
            row["label"]
            for model in model_rows
            for row in medium.features[model["asset"]][model["n_train"] :]
        ]
        scores = [
            probabilities(model | {"units": 1}, medium.features[model["asset"]])
            for model in model_rows
        ]
        assert (
            f.auc(
                labels,
                np.concatenate(
                    [p[model["n_train"] :] for p, model in zip(scores, model_rows)]
                ),
            )
            > 0.85
        )


def test_model_run_computes_macd_and_trading_calendar_once(spark, odd, tmp_path):
    with (
        mock.patch.object(signals, "with_macd", wraps=signals.with_macd) as macd_spy,
        mock.patch.object(
            market, "trading_calendar", wraps=market.trading_calendar
        ) as calendar_spy,
    ):
        run = ModelRun(
            spark,
            DAILY_RETURNS.path(odd.folder),
            str(tmp_path),
            None,
            against_rule=True,
        )
        run.rule_portfolio()
    assert (macd_spy.call_count, calendar_spy.call_count) == (1, 1)


def test_training_partition_count_rounds_up_to_multiple_of_cores(spark, monkeypatch):
    monkeypatch.setattr("trendspark.models.histories._ASSETS_PER_TASK", 20)
    cores = spark.sparkContext.defaultParallelism
    row_id = F.col("id")
    features_df = spark.range(2 * 20 * (cores + 1)).select(
        F.floor(row_id / 2).cast("string").alias("asset"),
        F.date_from_unix_date((row_id % 2).cast("int")).alias("trade_date"),
        *(F.lit(1.0).alias(name) for name in [*FEATURES, "label"]),
    )
    rows = collect_rows(
        build_training_histories(with_asset_split(features_df)).select(
            F.spark_partition_id().alias("task")
        )
    )
    assert (
        len(rows) == 20 * (cores + 1)
        and len({row["task"] for row in rows}) == 2 * cores
    )
