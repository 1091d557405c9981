"""Batch scoring jobs for stored models. Invalid classifiers are reported and skipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.jobs.running import run_concurrently
from trendspark.jobs.signal_store import SignalStore, open_market
from trendspark.models import classifier, forecaster, logistic
from trendspark.operators import evaluation, features, model_trading, sequences, splits
from trendspark.operators.panel import DAY_KEY, of_assets
from trendspark.operators.performance import performance_report, with_equity_curve
from trendspark.operators.series import ASSET_SERIES, Series
from trendspark.sources import tables
from trendspark.sources.outputs import Outputs
from trendspark.sources.scratch import materialize

_MODEL_SERIES = Series(("family", "model_id"))
_MODEL_STRATEGY_SERIES = Series((*_MODEL_SERIES.keys, "strategy", "asset"))


def score_logistic(
    spark: SparkSession, models: str, returns: str, output: str
) -> DataFrame:
    """Write the ``predictions`` of stored logistic models over their assets' histories."""
    outputs = Outputs(spark, output)
    valid_models = _load_valid_logistic_models(outputs, models)
    features_df = features.build_feature_rows(
        _load_model_observations(valid_models, returns)
    )
    return outputs.write("predictions", logistic.predict(valid_models, features_df))


def score_classifiers(
    spark: SparkSession, models: str, returns: str, output: str
) -> DataFrame:
    """Write the ``predictions`` of stored LSTM classifiers over their assets' histories."""
    outputs = Outputs(spark, output)
    valid_models = _load_valid_lstm_models(outputs, models)
    features_df = features.build_feature_rows(
        _load_model_observations(valid_models, returns)
    )
    return outputs.write("predictions", classifier.predict(valid_models, features_df))


def score_forecaster(
    spark: SparkSession, layers: str, signals: str, output: str
) -> DataFrame:
    """Write a stored forecaster's ``forecasts`` for the test signals. Raises an error if the model is invalid."""
    network = forecaster.load(tables.FORECASTER_LAYERS.read(spark, layers))
    test_df = tables.SPLIT_SIGNALS.read(spark, signals).filter(
        F.col("split") == splits.TEST
    )
    segments = sequences.build_sequence_segments(
        sequences.get_valid_signals(test_df), F.array("signal_value"), ASSET_SERIES
    )
    forecasts = forecaster.single_channel(
        forecaster.forecast(segments, ["asset"], network)
    )
    return Outputs(spark, output).write("forecasts", forecasts)


def rank_stored_models(
    spark: SparkSession,
    logistic_models: str,
    lstm_models: str,
    returns: str,
    output: str,
) -> DataFrame:
    """Rank each asset's logistic and LSTM classifiers on its holdout set and write the ``leaderboard``.

    LSTMs run over the training period first to warm up their hidden state before the holdout.
    """
    outputs = Outputs(spark, output)
    logistic_df, lstm_df, assets = _load_valid_models(
        outputs, logistic_models, lstm_models
    )
    split_df = materialize(
        splits.with_asset_split(
            features.feature_table(_load_model_observations(assets, returns))
        ),
        "features",
    )
    return outputs.write(
        "leaderboard",
        evaluation.rank_models(
            _score_holdout(logistic_df, lstm_df, split_df), _MODEL_SERIES.keys
        ),
    )


def trade_stored_models(
    spark: SparkSession, store: str, logistic_models: str, lstm_models: str, output: str
) -> DataFrame:
    """Backtest each stored classifier against the trend rule on its holdout set, using only a signal store.

    Both strategies are sized at the previous close and trade on exactly the same days. Writes their daily and
    cumulative ``strategy_returns`` for each model, and a ``report`` with their six performance metrics.
    """
    signals = SignalStore(spark, store).rows
    outputs = Outputs(spark, output)
    logistic_df, lstm_df, assets = _load_valid_models(
        outputs, logistic_models, lstm_models
    )
    # Only the LSTMs need the training rows; partitioning by split lets other readers scan just the holdout.
    split_df = materialize(
        model_trading.holdout_trading_days(of_assets(signals, assets)),
        "features",
        partition_by="asset_split",
    )
    returns = model_trading.beside_the_rule(
        _score_holdout(logistic_df, lstm_df, split_df), _MODEL_SERIES
    )
    returns = outputs.write(
        "strategy_returns",
        with_equity_curve(returns, "strat_ret", _MODEL_STRATEGY_SERIES),
    )
    return outputs.write(
        "report", performance_report(returns, "strat_ret", _MODEL_STRATEGY_SERIES)
    )


def _load_valid_models(
    outputs: Outputs, logistic_models: str, lstm_models: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the valid logistic models, the valid LSTM models, and the union of their assets."""
    logistic_df, lstm_df = run_concurrently(
        outputs.spark,
        lambda: _load_valid_logistic_models(outputs, logistic_models),
        lambda: _load_valid_lstm_models(outputs, lstm_models),
    )
    return (
        logistic_df,
        lstm_df,
        logistic_df.select("asset").union(lstm_df.select("asset")),
    )


def _score_holdout(
    logistic_df: DataFrame, lstm_df: DataFrame, split_df: DataFrame
) -> DataFrame:
    is_holdout = F.col("asset_split") == splits.TEST
    holdout = split_df.filter(is_holdout)
    predictions = (
        logistic.predict(logistic_df, holdout)
        .withColumn("family", F.lit("logistic"))
        .unionByName(
            classifier.predict(lstm_df, split_df, is_holdout).withColumn(
                "family", F.lit("lstm")
            )
        )
    )
    return predictions.join(holdout, DAY_KEY)


def _load_valid_logistic_models(outputs: Outputs, path: str) -> DataFrame:
    checked_models = logistic.with_faults(
        tables.LOGISTIC_MODELS.read(outputs.spark, path)
    )
    return _quarantine_invalid_models(
        outputs, "invalid_logistic_models", checked_models
    )


def _load_valid_lstm_models(outputs: Outputs, path: str) -> DataFrame:
    checked_models = classifier.with_faults(
        tables.LSTM_CLASSIFIERS.read(outputs.spark, path)
    )
    return _quarantine_invalid_models(outputs, "invalid_lstm_models", checked_models)


def _quarantine_invalid_models(
    outputs: Outputs, name: str, checked_models: DataFrame
) -> DataFrame:
    outputs.write(
        name,
        checked_models.filter(F.isnotnull("fault")).select(
            "model_id", "asset", "fault"
        ),
    )
    return checked_models.filter(F.isnull("fault")).drop("fault")


def _load_model_observations(models: DataFrame, returns: str) -> DataFrame:
    return open_market(models.sparkSession, returns).observations(models)
