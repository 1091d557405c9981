"""Individual steps of the larger queries, for computing a single metric or intermediate result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.functions import dates
from trendspark.functions.trading import direction
from trendspark.jobs import rule_study
from trendspark.operators import (
    assets,
    calendar,
    evaluation,
    sequences,
    series,
    signals,
    statistics,
    tuning,
)
from trendspark.operators.model_trading import COMPARISON_DAYS
from trendspark.operators.panel import DAY_KEY
from trendspark.operators.performance import METRICS
from trendspark.operators.reshape import drop_nulls_without_pushdown
from trendspark.plans.inputs import observations, run_job
from trendspark.plans.series import annualized_moments, performance_report
from trendspark.sources.tables import (
    ASSET_LIST,
    DAILY_RETURNS,
    HOLDOUT_SCORES,
    PANEL_LINES,
    SEARCH_RESULTS,
    SPLIT_SIGNALS,
)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned panel, keeping asset-days whose latest record has a valid return."""
    return observations(spark, data_dir)


def series_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of each asset's first observation."""
    return statistics.annualized_moments(observations(spark, data_dir)).select(
        "asset", "start_date"
    )


def slice_rows(
    spark: SparkSession, data_dir: str, tail: int = COMPARISON_DAYS
) -> DataFrame:
    """Return each asset's last ``tail`` observations, defaulting to the comparison period length."""
    return series.slice_rows(observations(spark, data_dir), tail=tail)


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage change in each asset's price index between consecutive business month ends."""
    return statistics.monthly_changes(observations(spark, data_dir))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing or invalid values in each asset's daily external signals."""
    return series.forward_fill(
        sequences.deduplicate_signals(SPLIT_SIGNALS.load(spark, data_dir)),
        ["signal_value"],
    )


def parse_format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived line's first field as a date and a formatted string, or null if it is not a date."""
    parsed_date = dates.parse_date(F.substring_index("line_text", ",", 1))
    return PANEL_LINES.load(spark, data_dir).select(
        "file_id",
        "line_no",
        parsed_date.alias("trade_date"),
        dates.format_date(parsed_date).alias("date_text"),
    )


def business_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each date in the trading calendar to the business month end it is reported under."""
    calendar_df = calendar.trading_calendar(DAILY_RETURNS.load(spark, data_dir))
    return calendar_df.select(
        "trade_date",
        "cal_idx",
        dates.business_month_end("trade_date").alias("month_end"),
    )


def sample_skew_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias-corrected skewness and excess kurtosis of each asset's daily changes."""
    return annualized_moments(spark, data_dir).select("asset", "skew", "kurt")


def sharpe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's Sharpe ratio: annualized mean return divided by volatility."""
    return performance_report(spark, data_dir).select("asset", "sharpe")


def annual_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's compound annual growth rate (CAGR)."""
    return performance_report(spark, data_dir).select("asset", "annual_return")


def annual_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's annualized volatility."""
    return performance_report(spark, data_dir).select("asset", "annual_volatility")


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's maximum peak-to-trough drawdown."""
    return performance_report(spark, data_dir).select("asset", "max_drawdown")


def sortino_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's Sortino ratio: annualized mean return divided by downside deviation."""
    return performance_report(spark, data_dir).select("asset", "sortino")


def calmar_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's Calmar ratio: CAGR divided by maximum drawdown."""
    return performance_report(spark, data_dir).select("asset", "calmar")


def round_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each asset's performance metrics to four decimal places for display."""
    return statistics.round_stats(performance_report(spark, data_dir), METRICS)


def join_asset_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join performance metrics to the deduplicated asset list, keeping only assets with returns."""
    metadata_df = ASSET_LIST.load(spark, data_dir).distinct()
    return assets.join_asset_metadata(performance_report(spark, data_dir), metadata_df)


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all rows of the asset list in report order: by class, description and code."""
    return statistics.sort_report(
        ASSET_LIST.load(spark, data_dir), statistics.SUMMARY_ORDER
    )


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each asset's performance metrics to a CSV report and read it back."""
    return run_job(rule_study.write_performance_report, spark, data_dir, DAILY_RETURNS)


def trend_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's three per-speed scores and their mean, the trend score."""
    signals_df = signals.with_signals(observations(spark, data_dir))
    return signals_df.select(*DAY_KEY, *signals.STANDARD_RULE.scores, "trend")


def position_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule's position before volatility scaling for each row with a non-null trend."""
    return drop_nulls_without_pushdown(
        signals.signal_table(observations(spark, data_dir)), ["trend"]
    ).drop("price")


def threshold_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an up or down prediction to each valid holdout score using the decision threshold."""
    scores_df = evaluation.filter_valid_scores(HOLDOUT_SCORES.load(spark, data_dir))
    return scores_df.withColumn("prediction", direction("score", evaluation.THRESHOLD))


def parameter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged search's parameter grid with the number of completed folds per candidate."""
    fits_df = tuning.logged_fits(SEARCH_RESULTS.load(spark, data_dir))
    return tuning.grid_progress(fits_df, ["search_id"])
