"""Evaluation reports for logged grid searches and classifier holdout scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.operators import evaluation, tuning
from trendspark.sources.tables import HOLDOUT_SCORES, SEARCH_RESULTS

_RUN_KEY = ["run_id"]
_SEARCH_KEY = ["search_id"]


def cv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's mean validation accuracy and ROC AUC."""
    return tuning.cv_scores(_load_fits(spark, data_dir), _SEARCH_KEY)


def cv_results_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each search's mean accuracy by L1 ratio and regularization strength."""
    return tuning.accuracy_pivot(cv_scores(spark, data_dir), _SEARCH_KEY)


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each search's best candidate among those scored on all folds."""
    return tuning.best_candidates(
        tuning.fully_scored(_load_fits(spark, data_dir), _SEARCH_KEY), _SEARCH_KEY
    )


def pending_search_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending fits of each interrupted or partially failed search."""
    return tuning.pending_fits(_load_fits(spark, data_dir), _SEARCH_KEY)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix at decision thresholds of 0 and 0.5."""
    return evaluation.confusion_matrix(
        _load_scores(spark, data_dir), _RUN_KEY, (0.0, evaluation.THRESHOLD)
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision and recall per run and asset."""
    return evaluation.classification_metrics(
        _load_scores(spark, data_dir), [*_RUN_KEY, "asset"]
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC curve."""
    return evaluation.RocAnalysis(_load_scores(spark, data_dir), _RUN_KEY).curve()


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC."""
    return evaluation.RocAnalysis(_load_scores(spark, data_dir), _RUN_KEY).auc()


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC to within 0.003, without sorting, for runs that contain both classes."""
    return evaluation.approximate_auc(_load_scores(spark, data_dir), _RUN_KEY).filter(
        F.isnotnull("auc")
    )


def _load_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    return tuning.logged_fits(SEARCH_RESULTS.load(spark, data_dir))


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_valid_scores(HOLDOUT_SCORES.load(spark, data_dir))
