"""Trend signals and their intermediate steps."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from trendspark.jobs import maintenance, rule_study
from trendspark.operators import backtests, signals, sketches
from trendspark.operators.panel import DAY_KEY
from trendspark.operators.signals import STANDARD_RULE
from trendspark.plans.inputs import observations, run_job
from trendspark.sources import wide_csv
from trendspark.sources.tables import DAILY_RETURNS, PANEL_LINES

LAST_REFRESH = datetime.datetime(2024, 7, 1)


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD (short minus long moving average of price) at three speeds."""
    macd_cols = (f"macd_{short}_{long}" for short, long in STANDARD_RULE.speeds)
    return signals.with_macd(observations(spark, data_dir)).select(*DAY_KEY, *macd_cols)


def normalized_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the three MACD series by price volatility, then by their own volatility."""
    scaled_cols = (f"q_{short}" for short, _ in STANDARD_RULE.speeds)
    scores_df = signals.with_normalized_macd(observations(spark, data_dir))
    return scores_df.select(*DAY_KEY, *scaled_cols, *STANDARD_RULE.scores)


def signal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price, trend score and position for each observation."""
    return run_job(rule_study.write_signal_table, spark, data_dir, DAILY_RETURNS)


def refresh_signal_table(
    spark: SparkSession, data_dir: str, since: datetime.datetime = LAST_REFRESH
) -> DataFrame:
    """Return the signal table inserts, updates and deletes caused by records received at or after ``since``."""
    return run_job(
        maintenance.refresh_signals, spark, data_dir, DAILY_RETURNS, since=since
    )


def accumulated_trend_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the archived files' trend scores as a cumulative mean over each column and all preceding columns."""
    signals_df = backtests.compute_file_signals(
        wide_csv.parse_panel(PANEL_LINES.load(spark, data_dir))
    )
    return signals_df.select(
        "file_id", "asset_ord", "trade_date", "asset", "trend", "position"
    )


def approx_trend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily cross-sectional trend score quantiles and report how many scores are positive."""
    return sketches.trend_quantiles(signals.signal_table(observations(spark, data_dir)))
