"""Training, tuning and inference queries for the logistic regression and LSTM models."""

import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from trendspark.jobs import (
    asset_study,
    continued_scoring,
    forecast_study,
    logistic_study,
    lstm_study,
    pipeline_study,
    scoring,
    signal_store,
)
from trendspark.jobs.datasets import StudyDesign
from trendspark.models import logistic
from trendspark.operators.tuning import parameter_grid
from trendspark.plans.inputs import run_job
from trendspark.sources.outputs import Outputs
from trendspark.sources.scratch import create_scratch_folder
from trendspark.sources.tables import (
    ASSET_LIST,
    DAILY_RETURNS,
    FORECASTER_LAYERS,
    LINKED_SIGNALS,
    LOGISTIC_MODELS,
    LSTM_CLASSIFIERS,
    SPLIT_SIGNALS,
)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a pooled logistic model on all assets' training rows for each of the three penalties."""
    return run_job(logistic_study.fit_pooled, spark, data_dir, DAILY_RETURNS)


def fit_logistic_per_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic-net logistic model per asset."""
    return run_job(logistic_study.fit_per_asset, spark, data_dir, DAILY_RETURNS)


def walk_forward_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation scores for the 54 logistic candidates on the eight pooled folds."""
    return run_job(logistic_study.search_pooled, spark, data_dir, DAILY_RETURNS)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the pooled search's best candidate and return its hyperparameters, scaling and coefficients."""
    return run_job(logistic_study.select_pooled_model, spark, data_dir, DAILY_RETURNS)


def logistic_direction_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from the best pooled logistic model in the search."""
    return run_job(logistic_study.run_pooled_study, spark, data_dir, DAILY_RETURNS)


def logistic_pipeline_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a pipeline's penalty and iteration limit by ROC AUC, save and reload it, and score the holdout set."""
    options = {
        "grid": parameter_grid(l1_ratios=[0.4]),
        "max_iters": (2, 50),
        "tol": 1e-6,
        "metric": "auc",
    }
    return run_job(
        pipeline_study.tune_pipeline, spark, data_dir, DAILY_RETURNS, **options
    )


def tune_logistic_per_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's best candidate and its holdout metrics."""
    return run_job(logistic_study.tune_per_asset, spark, data_dir, DAILY_RETURNS)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-sample probabilities and returns for a pooled model retrained on each fold."""
    return run_job(
        logistic_study.run_walk_forward_backtest, spark, data_dir, DAILY_RETURNS
    )


def fit_sequence_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a stateful LSTM classifier per asset and return its weights."""
    return run_job(lstm_study.train_classifiers, spark, data_dir, DAILY_RETURNS)


def lstm_direction_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout probabilities and returns for each asset's stateful LSTM classifier."""
    return run_job(lstm_study.run_study, spark, data_dir, DAILY_RETURNS)


def sequence_classifier_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wide LSTM classifier's accuracy on each asset's eight walk-forward folds."""
    return run_job(lstm_study.run_search, spark, data_dir, DAILY_RETURNS)


def tune_sequence_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the wide and narrow LSTM classifiers per asset and evaluate the best on the holdout set."""
    report_df = run_job(lstm_study.tune_classifiers, spark, data_dir, DAILY_RETURNS)
    param_cols = "candidate_no", "units", "epochs", "recurrent_dropout"
    result_cols = "fold_accuracies", "cv_accuracy", "chosen", "test_accuracy"
    return report_df.select("asset", *param_cols, "n_train", "n_test", *result_cols)


def look_back_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each asset's LSTM weights and holdout metrics with backpropagation truncated to a day and a month."""
    return run_job(lstm_study.compare_look_backs, spark, data_dir, DAILY_RETURNS)


def chosen_asset_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune logistic and LSTM models on four folds and predict probabilities for each currency's last 20% of days."""
    asset_list_path = ASSET_LIST.path(data_dir)
    design = StudyDesign(
        asset_class="currency",
        asset_list=asset_list_path,
        train_share=Fraction(4, 5),
        n_folds=4,
    )
    return run_job(
        asset_study.run_asset_study, spark, data_dir, DAILY_RETURNS, design=design
    )


def fit_sequence_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one stacked LSTM on all assets' signals and return its layers."""
    return run_job(forecast_study.train_forecaster, spark, data_dir, SPLIT_SIGNALS)


def forecaster_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled forecaster's cumulative steps and train/validation loss by epoch, flagging the one selected."""
    outputs = Outputs(spark, create_scratch_folder(spark, "learning-curve"))
    forecast_study.train_forecaster(spark, SPLIT_SIGNALS.path(data_dir), outputs.root)
    return outputs.read("losses").select(
        "epoch", "n_steps", "train_loss", "loss", "kept"
    )


def signal_forecast_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test-period forecasts and returns for one stacked LSTM trained on all assets' signals."""
    input_tables = SPLIT_SIGNALS, SPLIT_SIGNALS, DAILY_RETURNS
    return run_job(forecast_study.run_study, spark, data_dir, *input_tables)


def joint_signal_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test-period forecasts from a multivariate stacked LSTM that models all assets jointly."""
    return run_job(
        forecast_study.run_joint_study, spark, data_dir, SPLIT_SIGNALS, SPLIT_SIGNALS
    )


def linked_signal_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joint forecaster's test-period forecasts for the universe with lead-lag relationships."""
    return run_job(
        forecast_study.run_joint_study, spark, data_dir, LINKED_SIGNALS, LINKED_SIGNALS
    )


def predict_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every asset's feature history with each of its stored logistic models."""
    return run_job(
        scoring.score_logistic, spark, data_dir, LOGISTIC_MODELS, DAILY_RETURNS
    )


def predict_sequence_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every asset's feature history with each of its stored LSTM classifiers."""
    return run_job(
        scoring.score_classifiers, spark, data_dir, LSTM_CLASSIFIERS, DAILY_RETURNS
    )


def resume_sequence_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored LSTM classifiers' scores and states from three incremental runs: before, in and after H2 2023."""
    cutoffs = datetime.date(2023, 7, 1), datetime.date(2024, 1, 1)
    return run_job(
        continued_scoring.score_by_periods,
        spark,
        data_dir,
        LSTM_CLASSIFIERS,
        DAILY_RETURNS,
        cuts=cutoffs,
    )


def predict_sequence_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test-period signal from the previous 63 values using the stored forecaster."""
    return run_job(
        scoring.score_forecaster, spark, data_dir, FORECASTER_LAYERS, SPLIT_SIGNALS
    )


def stored_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each asset's stored logistic and LSTM classifiers by holdout performance."""
    input_tables = LOGISTIC_MODELS, LSTM_CLASSIFIERS, DAILY_RETURNS
    return run_job(scoring.rank_stored_models, spark, data_dir, *input_tables)


def stored_signal_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout backtest metrics for each stored classifier and the trend rule, using stored signals."""
    store_path = create_scratch_folder(spark, "signal-store")
    signal_store.store_signals(spark, DAILY_RETURNS.path(data_dir), store_path)
    model_paths = LOGISTIC_MODELS.path(data_dir), LSTM_CLASSIFIERS.path(data_dir)
    return scoring.trade_stored_models(
        spark, store_path, *model_paths, create_scratch_folder(spark, "stored-models")
    )


def selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features selected by each stored logistic model."""
    return logistic.selected_features(LOGISTIC_MODELS.load(spark, data_dir))
