"""End-to-end direction study comparing tuned logistic models with LSTM classifiers on selected assets."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.jobs import logistic_study, lstm_study
from trendspark.jobs.datasets import ALL_ASSETS, ModelRun, StudyDesign
from trendspark.jobs.reports import holdout_report_steps, write_roc
from trendspark.jobs.running import DEFAULT_NUM_COMMITS, run_concurrently
from trendspark.models import logistic
from trendspark.models.classifier import NARROW, ClassifierSettings
from trendspark.operators.panel import DAY_KEY, of_assets
from trendspark.operators.reshape import stack
from trendspark.operators.splits import TEST
from trendspark.operators.tuning import CANDIDATE, STANDARD_GRID, Candidate

FAMILIES = ("logistic", "lstm")


def run_asset_study(
    spark: SparkSession,
    returns: str,
    output: str,
    design: StudyDesign = ALL_ASSETS,
    grid: Sequence[Candidate] = STANDARD_GRID,
    settings: ClassifierSettings = NARROW,
    commits: int = DEFAULT_NUM_COMMITS,
) -> DataFrame:
    """Tune a logistic model and train an LSTM for each selected asset, and compare them on its holdout set.

    An asset is included if at least one fold has both classes in its training data. Writes ``logistic_models`` and
    ``lstm_models``, their ``predictions``, ``confusion_matrix`` and ``classification_metrics``, the logistic
    ``roc_curve`` and ``roc_auc``, and the LSTM's ``trades``, ``performance`` and ``comparison`` with the
    rule portfolio of the full feed. Completed steps are skipped on restart.
    """
    run = ModelRun(spark, returns, output, (grid, settings), design, against_rule=True)
    outputs = run.outputs
    logistic_df = outputs.once(
        "logistic_models", lambda: logistic_study.tuned_asset_models(run, grid, commits)
    )
    features_df = of_assets(run.features, logistic_df)
    lstm_df = outputs.once(
        "lstm_models",
        lambda: lstm_study.asset_classifiers(run, features_df, settings, commits),
    )
    trades_df = lstm_study.trade_holdout(run, lstm_df)

    def predict() -> DataFrame:
        holdout_df = run.features.filter(F.col("asset_split") == TEST).join(
            logistic_df, "asset"
        )
        return holdout_df.join(
            trades_df.select(*DAY_KEY, "probability"), DAY_KEY
        ).select(
            *DAY_KEY,
            "label",
            "n_train",
            "n_folds",
            *CANDIDATE,
            F.col("mean_accuracy").alias("cv_accuracy"),
            logistic.probability().alias("logistic_probability"),
            F.col("probability").alias("lstm_probability"),
        )

    predictions_df = outputs.once("predictions", predict)
    projections = (
        {"family": family, "score": F.col(f"{family}_probability")}
        for family in FAMILIES
    )
    scores_df = stack(predictions_df, ["asset", "label"], projections)
    run_concurrently(
        spark,
        partial(
            write_roc,
            outputs,
            scores_df.filter(F.col("family") == "logistic"),
            ["asset"],
        ),
        *holdout_report_steps(outputs, scores_df, ["asset", "family"]),
        *lstm_study.trade_report_steps(run, trades_df),
    )
    return predictions_df
