"""Command-line interface with one subcommand per job and options derived from the job's parameters."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from trendspark.jobs import (
    asset_study,
    continued_scoring,
    datasets,
    files,
    forecast_study,
    growing_folder,
    logistic_study,
    lstm_study,
    maintenance,
    pipeline_study,
    rule_choice,
    rule_study,
    scoring,
    signal_store,
    summary_sheets,
)
from trendspark.jobs.signal_store import IncompleteStoreError
from trendspark.models.forecaster import InvalidModel
from trendspark.options import add_options, build_job_arguments
from trendspark.session import build_session
from trendspark.sources.batches import NoCommittedBatchError
from trendspark.sources.outputs import InputsChangedError
from trendspark.sources.tables import SchemaMismatchError
from trendspark.streaming import ingest, models, panel_views
from trendspark.streaming.job import StreamJob

BATCH_JOBS = {
    "import-returns": files.import_returns,
    "import-signals": files.import_signals,
    "load-assets": files.load_assets,
    "load-panel": files.load_panel_folder,
    "refresh-panel": growing_folder.refresh_panel,
    "validate-files": files.validate_folder,
    "backtest-files": files.backtest_folder,
    "export-sheets": files.export_sheets,
    "export-summary": summary_sheets.export_summary_sheets,
    "import-summary": summary_sheets.import_summary_sheets,
    "merge-delivery": maintenance.merge_delivery,
    "merge-feed": maintenance.merge_feed,
    "backfill": maintenance.backfill_panel,
    "refresh-signals": maintenance.refresh_signals,
    "asset-summary": rule_study.write_asset_summary,
    "performance": rule_study.write_performance_report,
    "monthly-panel": rule_study.write_monthly_panel,
    "signals": rule_study.write_signal_table,
    "store-signals": signal_store.store_signals,
    "update-signals": signal_store.update_signals,
    "backtest": rule_study.run_backtest,
    "target-positions": rule_study.write_target_positions,
    "rule-study": rule_study.run_rule_study,
    "rule-choice": rule_choice.run_rule_choice,
    "features": datasets.write_feature_table,
    "export-signals": datasets.export_signals,
    "fit-logistic": logistic_study.fit_pooled,
    "fit-logistic-per-asset": logistic_study.fit_per_asset,
    "logistic-search": logistic_study.search_pooled,
    "select-logistic": logistic_study.select_pooled_model,
    "logistic-study": logistic_study.run_pooled_study,
    "tune-logistic-per-asset": logistic_study.tune_per_asset,
    "walk-forward-backtest": logistic_study.run_walk_forward_backtest,
    "tune-pipeline": pipeline_study.tune_pipeline,
    "train-lstm": lstm_study.train_classifiers,
    "lstm-study": lstm_study.run_study,
    "lstm-search": lstm_study.run_search,
    "tune-lstm": lstm_study.tune_classifiers,
    "look-back-study": lstm_study.compare_look_backs,
    "asset-study": asset_study.run_asset_study,
    "train-forecaster": forecast_study.train_forecaster,
    "forecast-study": forecast_study.run_study,
    "joint-forecast-study": forecast_study.run_joint_study,
    "score-logistic": scoring.score_logistic,
    "score-lstm": scoring.score_classifiers,
    "score-forecaster": scoring.score_forecaster,
    "score-pipeline": pipeline_study.score_pipeline,
    "score-by-periods": continued_scoring.score_by_periods,
    "continue-scoring": continued_scoring.continue_scoring,
    "leaderboard": scoring.rank_stored_models,
    "trade-stored-models": scoring.trade_stored_models,
}

STREAM_JOBS = {
    "stream-ingest": ingest.ReturnIngest,
    "stream-monthly-returns": panel_views.MonthlyReturns,
    "stream-volatility": panel_views.LatestVolatility,
    "stream-positions": panel_views.LatestPositions,
    "stream-portfolio": panel_views.PortfolioReturns,
    "stream-classifier-metrics": models.ClassifierMonitor,
    "stream-forecasts": models.ForecastService,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``job`` to the callable it runs."""
    parser = argparse.ArgumentParser(
        "trendspark", description="Trend-following research on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in BATCH_JOBS.items():
        _add_command(subparsers, name, job)
    for name, job_type in STREAM_JOBS.items():
        subparser = _add_command(subparsers, name, job_type)
        subparser.add_argument(
            "--source", required=True, help=f"folder of {job_type.source.name} files"
        )
        subparser.add_argument(
            "--max-files", type=int, help="most files per micro-batch"
        )
        subparser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its main table."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        job_kwargs = build_job_arguments(args.job, vars(args))
    except ValueError as exc:
        parser.error(str(exc))
    try:
        result = args.job(build_session(), **job_kwargs)
        (_run_stream(result, args) if isinstance(result, StreamJob) else result).show()
    except (
        SchemaMismatchError,
        InputsChangedError,
        InvalidModel,
        NoCommittedBatchError,
        IncompleteStoreError,
    ) as exc:
        parser.exit(1, f"trendspark: {exc}\n")


def _add_command(subparsers, name: str, job: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(job).replace("``", "")
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(job=job)
    add_options(subparser, job)
    return subparser


def _run_stream(job: StreamJob, args: argparse.Namespace) -> DataFrame:
    stream_df = job.source.stream(job.store.spark, args.source, args.max_files)
    if args.every:
        job.start(stream_df, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(stream_df)
    return job.result()
