"""Tests for the bucketed signal store: layout, downstream jobs and validation errors."""

import re

import numpy as np
import pytest

from tests import odd_tables
from tests.brute_force import backtests as slow_backtests
from tests.brute_force import datasets as slow_datasets
from tests.brute_force import formulas as f
from tests.brute_force import models as slow_models
from tests.brute_force import series as slow_series
from tests.comparing import assert_same_rows
from tests.restarting import data_files, stopping_at
from trendspark.jobs import datasets, rule_choice, rule_study, scoring
from trendspark.jobs.signal_store import (
    IncompleteStoreError,
    SignalStore,
    store_signals,
)
from trendspark.operators import features
from trendspark.operators.signals import STANDARD_RULE, TrendRule
from trendspark.sources.outputs import InputsChangedError, Outputs
from trendspark.sources.tables import (
    ASSET_LIST,
    DAILY_RETURNS,
    LOGISTIC_MODELS,
    LSTM_CLASSIFIERS,
    SPLIT_SIGNALS,
)

DAY_KEY = "asset trade_date"


@pytest.fixture(scope="module")
def store(spark, odd, tmp_path_factory):
    """Build a signal store, then truncate its source feed so that no job can fall back on the feed."""
    folder = tmp_path_factory.mktemp("signals")
    store_path = f"{folder}/the desk's store"
    store_signals(
        spark,
        odd_tables.write_table(folder / "feed", "daily_returns", odd.feed),
        store_path,
        buckets=5,
    )
    odd_tables.write_table(folder / "feed", "daily_returns", [])
    return store_path


def test_new_session_reads_all_signals_and_leaves_catalog_empty(spark, odd, store):
    session = spark.newSession()
    signal_store = SignalStore(session, store)
    expected = [
        day | {"cal_idx": day["tick"], "cal_last": len(odd.calendar) - 1}
        for day in odd.days.values()
    ]
    assert_same_rows(signal_store.rows, expected, DAY_KEY)
    assert (
        dict(signal_store.calendar.select("trade_date", "cal_idx").collect())
        == odd.calendar
    )
    assert len(data_files(store, "signals")) == 5 and not session.catalog.listTables()


def test_features_backtest_and_export_from_store_match_reference(
    spark, odd, store, tmp_path
):
    job_args = spark, store, str(tmp_path)
    assert_same_rows(
        datasets.write_feature_table(*job_args),
        slow_datasets.feature_table(odd),
        DAY_KEY,
    )
    assert_same_rows(
        rule_study.run_backtest(*job_args),
        slow_backtests.momentum_backtest(odd),
        "variant",
    )
    assert_same_rows(
        datasets.export_signals(*job_args),
        slow_datasets.export_forecaster_signals(odd),
        DAY_KEY,
    )


def test_rule_jobs_from_store_match_reference(spark, odd, store, tmp_path):
    job_args = spark, store, str(tmp_path)
    assert_same_rows(
        rule_study.write_signal_table(*job_args), odd.days.values(), DAY_KEY
    )
    assert_same_rows(
        rule_study.write_target_positions(*job_args),
        slow_backtests.target_positions(odd),
        "asset",
    )
    assert_same_rows(
        rule_study.write_monthly_panel(*job_args),
        slow_series.monthly_asset_panel(odd),
        "asset month_end",
    )
    choices = rule_choice.run_rule_choice(spark, store, f"{tmp_path}/choice")
    choices = choices.select(
        "rule_no", "trade_year", "n_returns", "year_ret", "prior_sharpe", "chosen"
    )
    assert_same_rows(
        choices, slow_backtests.walk_forward_rule_choice(odd), "rule_no trade_year"
    )
    assert not (tmp_path / "choice" / "observations").exists()


def test_full_rule_study_from_store_matches_reference(spark, odd, store, tmp_path):
    manifest = rule_study.run_rule_study(
        spark, store, ASSET_LIST.path(odd.folder), str(tmp_path)
    )
    assert_same_rows(manifest, slow_backtests.rule_strategy_run(odd), "output_name")


def test_trade_stored_models_writes_daily_and_cumulative_returns(
    spark, odd, store, tmp_path
):
    model_paths = LOGISTIC_MODELS.path(odd.folder), LSTM_CLASSIFIERS.path(odd.folder)
    scoring.trade_stored_models(spark, store, *model_paths, str(tmp_path))
    expected = list(slow_models.stored_model_returns(odd))
    for strategy_rows in f.group_rows(
        expected, "family", "model_id", "strategy", order="trade_date"
    ).values():
        f.assign_columns(
            strategy_rows, cum_ret=f.growth(f.column(strategy_rows, "strat_ret")) - 1
        )
    assert np.isfinite(f.column(expected, "strat_ret")).any()
    actual_df = spark.read.parquet(f"{tmp_path}/strategy_returns").drop("equity")
    assert_same_rows(actual_df, expected, "family model_id strategy trade_date")


def test_rejects_incomplete_store_until_restart_completes_it(spark, odd, tmp_path):
    job_args = spark, DAILY_RETURNS.path(odd.folder), f"{tmp_path}/store"
    with pytest.raises(IncompleteStoreError):
        SignalStore(spark, f"{tmp_path}/store")
    with stopping_at(Outputs, "_mark_complete", 4):
        store_signals(*job_args)
    with pytest.raises(IncompleteStoreError):
        datasets.write_feature_table(spark, f"{tmp_path}/store", str(tmp_path))
    signal_files = data_files(tmp_path, "store/signals")
    assert store_signals(*job_args).count() == len(odd.days)
    assert data_files(tmp_path, "store/signals") == signal_files


def test_rejects_store_built_with_different_rule(spark, store, tmp_path):
    with pytest.raises(InputsChangedError, match="price_window=63"):
        datasets.write_feature_table(
            spark, store, str(tmp_path), TrendRule(price_window=21)
        )
