"""Per-asset prices, volatilities and summary statistics."""

from pyspark.sql import DataFrame, SparkSession

from trendspark.jobs import rule_study
from trendspark.operators import (
    assets,
    features,
    panel,
    performance,
    signals,
    sketches,
    statistics,
)
from trendspark.operators.panel import DAY_KEY
from trendspark.operators.series import (
    CALENDAR_CLOCK,
    OBSERVATION_CLOCK,
    pct_change,
    with_row_clock,
)
from trendspark.plans.inputs import observations, load_calendar_observations, run_job
from trendspark.sources.tables import ASSET_LIST, DAILY_RETURNS


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each asset's returns into a price index and add its daily percentage change."""
    prices_df = signals.with_price(observations(spark, data_dir))
    return prices_df.select(*DAY_KEY, "price", pct_change("price").alias("pct_change"))


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equity curve of one unit invested in each asset, including dates with a missing return."""
    panel_df = panel.build_current_panel(DAILY_RETURNS.load(spark, data_dir))
    return performance.with_equity_curve(panel_df).select(*DAY_KEY, "equity", "cum_ret")


def performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy-and-hold performance metrics for each asset."""
    return performance.performance_report(
        panel.build_current_panel(DAILY_RETURNS.load(spark, data_dir))
    )


def annualized_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's annualized mean, volatility and Sharpe ratio, plus skewness and kurtosis."""
    return statistics.annualized_moments(observations(spark, data_dir)).drop(
        "start_date"
    )


def asset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the listed assets, numbered in order of class and description."""
    return run_job(
        rule_study.write_asset_summary, spark, data_dir, DAILY_RETURNS, ASSET_LIST
    )


def monthly_asset_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's price and ex-ante volatility at every business month end in its date range."""
    return run_job(rule_study.write_monthly_panel, spark, data_dir, DAILY_RETURNS)


def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum returns over rolling windows of 1, 3, 6 and 12 months."""
    return features.trailing_sums(load_calendar_observations(spark, data_dir))


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility over rolling windows of 2 days and 1, 3, 6 and 12 months."""
    return features.trailing_volatilities(load_calendar_observations(spark, data_dir))


def ewm_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted mean price at each of the trend signal's six time scales."""
    scales = signals.STANDARD_RULE.scales
    means_df = signals.with_price_means(
        signals.with_price(observations(spark, data_dir)), scales
    )
    return means_df.select(*DAY_KEY, *(f"mean_{scale}" for scale in scales))


def ewm_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted daily volatility by per-asset observation index and shared calendar index."""
    df = with_row_clock(load_calendar_observations(spark, data_dir))
    df = signals.with_sigma(df, OBSERVATION_CLOCK, name="std_observation")
    df = signals.with_sigma(df, CALENDAR_CLOCK, name="std_calendar")
    return df.select(*DAY_KEY, "std_observation", "std_calendar")


def ex_ante_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualized volatility from the data available at each observation."""
    df = with_row_clock(observations(spark, data_dir))
    return signals.with_ex_ante_volatility(df).select(*DAY_KEY, "vol")


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles and median of daily returns per asset class."""
    members_df = assets.get_class_members(ASSET_LIST.load(spark, data_dir))
    return sketches.return_quantiles(observations(spark, data_dir), members_df)
