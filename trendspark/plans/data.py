"""Queries that load, validate, merge and reshape the raw inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.functions.numeric import finite_or_null
from trendspark.jobs import files, maintenance
from trendspark.jobs.summary_sheets import export_summary_sheets
from trendspark.operators import assets, calendar, panel, sequences, sketches
from trendspark.operators.series import ASSET_SERIES, last_non_null
from trendspark.plans.inputs import run_job
from trendspark.sources.scratch import create_scratch_folder
from trendspark.sources.tables import (
    ASSET_LIST,
    DAILY_RETURNS,
    PANEL_LINES,
    SPLIT_SIGNALS,
)


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived wide CSV files into one validated long-format table."""
    return files.load_panel(
        PANEL_LINES.load(spark, data_dir), create_scratch_folder(spark, "panel")
    )


def validate_panel_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid line in the archived files with the reason it failed validation."""
    return files.validate_lines(
        PANEL_LINES.load(spark, data_dir), create_scratch_folder(spark, "faults")
    )


def merge_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's batches in arrival order and return the resulting panel."""
    return run_job(maintenance.merge_feed, spark, data_dir, DAILY_RETURNS)


def backfill_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived returns that are missing from the feed or conflict with it."""
    stored_panel = maintenance.StoredPanel(spark, create_scratch_folder(spark, "panel"))
    stored_panel.merge(DAILY_RETURNS.load(spark, data_dir), batch=0, stamp=data_dir)
    return stored_panel.backfill(PANEL_LINES.load(spark, data_dir))


def to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot observations to the wide CSV export format, with one column per asset."""
    return run_job(files.export_sheets, spark, data_dir, DAILY_RETURNS)


def summary_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the asset summary as statistic-by-asset CSV sheets and read them back."""
    return run_job(export_summary_sheets, spark, data_dir, DAILY_RETURNS, ASSET_LIST)


def profile_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed per asset: received records, versions, valid returns, date range and gaps."""
    return panel.profile_feed(DAILY_RETURNS.load(spark, data_dir))


def approx_active_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct asset and asset-day counts per business month."""
    return sketches.feed_coverage(DAILY_RETURNS.load(spark, data_dir))


def unmatched_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find asset codes present only in the feed or only in the asset list, with hints for likely typos."""
    return assets.find_unmatched_assets(
        DAILY_RETURNS.load(spark, data_dir), ASSET_LIST.load(spark, data_dir)
    )


def select_series(
    spark: SparkSession, data_dir: str, asset_class: str = "currency"
) -> DataFrame:
    """Return the observations for one asset class."""
    members_df = ASSET_LIST.load(spark, data_dir).filter(
        F.col("asset_class") == asset_class
    )
    return panel.observations(
        panel.feed_of(DAILY_RETURNS.load(spark, data_dir), members_df)
    )


def align_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align returns with external signals, keeping dates present in either input (full outer join)."""
    observations_df = panel.observations(DAILY_RETURNS.load(spark, data_dir))
    signals_df = sequences.deduplicate_signals(
        SPLIT_SIGNALS.load(spark, data_dir).drop("split")
    )
    return panel.align_series(observations_df, signals_df, ("returns", "signals"))


def reindex_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex each asset to the full trading calendar, with nulls for missing dates."""
    feed_df = DAILY_RETURNS.load(spark, data_dir)
    return calendar.reindex_calendar(
        panel.get_latest_records(feed_df), calendar.trading_calendar(feed_df)
    )


def resample_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signal's last value per business month, with and without forward-filling empty months."""
    signals_df = SPLIT_SIGNALS.load(spark, data_dir).withColumn(
        "month_value", finite_or_null("signal_value")
    )
    return calendar.resample_month_end(signals_df, ["month_value"]).withColumn(
        "filled_value",
        last_non_null("month_value", calendar.to_monthly_series(ASSET_SERIES)),
    )
