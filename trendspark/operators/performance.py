"""Equity curves, drawdowns and the six performance metrics for any set of return series."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions import aggregates
from trendspark.functions.aggregates import TRADING_DAYS
from trendspark.functions.numeric import is_finite
from trendspark.functions.trading import annual_return, calmar_ratio
from trendspark.operators.reshape import stack
from trendspark.operators.rolling import rolling_mean, rolling_std, with_rolling_moments
from trendspark.operators.series import (
    ASSET_SERIES,
    OBSERVATION_CLOCK,
    Series,
    cumulative_growth,
    with_row_clock,
)

METRICS = [
    "sharpe",
    "annual_return",
    "annual_volatility",
    "max_drawdown",
    "sortino",
    "calmar",
]

# Drawdowns shallower than the threshold are floating-point noise; depths within the tolerance count as equal.
DRAWDOWN_THRESHOLD = -1e-9
DEPTH_TOLERANCE = 1e-12


def with_equity_curve(
    df: DataFrame, ret: str = "ret", series: Series = ASSET_SERIES
) -> DataFrame:
    """Add ``equity`` and ``cum_ret``. On a null return, ``equity`` is null and ``cum_ret`` carries forward."""
    growth = F.col("_growth")
    return (
        df.withColumn("_growth", F.coalesce(cumulative_growth(ret, series), F.lit(1.0)))
        .withColumns(
            {"equity": F.when(F.isnotnull(ret), growth), "cum_ret": growth - 1}
        )
        .drop("_growth")
    )


def with_drawdown(
    df: DataFrame, ret: str = "ret", series: Series = ASSET_SERIES
) -> DataFrame:
    """Add ``wealth``, the cumulative growth factor, and its ``drawdown`` from the running peak.

    The starting capital counts as a peak, so a loss on the first day is a drawdown.
    """
    peak = F.greatest(F.max("wealth").over(series.running), F.lit(1.0))
    return df.withColumn(
        "wealth", F.coalesce(cumulative_growth(ret, series), F.lit(1.0))
    ).withColumn("drawdown", F.col("wealth") / peak - 1)


def performance_report(
    df: DataFrame,
    ret: str = "ret",
    series: Series = ASSET_SERIES,
    n_days: Column | None = None,
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Compute Sharpe, annual return and volatility, maximum drawdown, Sortino and Calmar per series.

    Rows with a null return still count as elapsed time in the annual return; ``n_days``
    overrides that row count. ``extras`` are additional aliased aggregates to report. A metric
    that is undefined or overflows is null.
    """
    stats_df = (
        with_drawdown(df, ret, series)
        .groupBy(*series.keys)
        .agg(
            *extras,
            F.count(series.time).alias("n_days"),
            F.count(ret).alias("n_returns"),
            aggregates.sharpe_ratio(ret).alias("sharpe"),
            aggregates.annual_volatility(ret).alias("annual_volatility"),
            aggregates.sortino_ratio(ret).alias("sortino"),
            F.max_by("wealth", series.time).alias("wealth"),
            F.min("drawdown").alias("drawdown"),
        )
    )
    if n_days is not None:
        stats_df = stats_df.withColumn("n_days", n_days)
    # Wealth stays non-finite after an overflow, so checking its last value is enough.
    is_valid = (F.col("n_returns") > 0) & is_finite("wealth")
    annualized_return = F.when(is_valid, annual_return("wealth", "n_days"))
    max_drawdown = F.when(is_valid, F.col("drawdown"))
    return stats_df.select(
        *stats_df.columns[: len(series.keys) + len(extras)],
        "n_days",
        "n_returns",
        "sharpe",
        annualized_return.alias("annual_return"),
        "annual_volatility",
        max_drawdown.alias("max_drawdown"),
        "sortino",
        calmar_ratio(annualized_return, max_drawdown).alias("calmar"),
    )


def performance_report_for_labels(
    df: DataFrame, ret: str, labels: Sequence[Mapping[str, object]], **report_options
) -> DataFrame:
    """Run :func:`performance_report` for a fixed list of series, including those with no rows."""
    placeholders_df = stack(df.sparkSession.sql("SELECT 1"), [], labels)
    padded_df = df.unionByName(placeholders_df, allowMissingColumns=True)
    return performance_report(
        padded_df, ret, Series(tuple(labels[0])), **report_options
    )


def rolling_risk(
    df: DataFrame, ret: str, width: int = TRADING_DAYS, series: Series = ASSET_SERIES
) -> DataFrame:
    """Compute annualized volatility and Sharpe ratio per series over a rolling window of ``width`` returns."""
    returns_df = with_row_clock(df.filter(F.isnotnull(ret)), series)
    volatility = rolling_std(ret, width) * math.sqrt(TRADING_DAYS)
    return (
        with_rolling_moments(returns_df, [ret], [width], series=series)
        .filter(F.col(OBSERVATION_CLOCK.tick) >= width - 1)
        .select(
            *series.keys,
            series.time,
            volatility.alias("realized_vol"),
            F.try_divide(rolling_mean(ret, width) * TRADING_DAYS, volatility).alias(
                "sharpe"
            ),
        )
    )


def drawdown_episodes(
    df: DataFrame, ret: str, series: Series = ASSET_SERIES
) -> DataFrame:
    """Return one row per drawdown episode with its start, duration, trough, depth and recovery date."""
    in_drawdown = F.col("drawdown") < DRAWDOWN_THRESHOLD
    daily_df = with_drawdown(df.filter(F.isnotnull(ret)), ret, series).withColumns(
        {
            "_episode": F.count_if(~in_drawdown).over(series.running),
            "_next_date": F.lead(series.time).over(series.ordered),
        }
    )
    episode_keys = [*series.keys, "_episode"]
    at_trough = F.col("drawdown") - F.col("depth") <= DEPTH_TOLERANCE
    return (
        daily_df.filter(in_drawdown)
        .withColumn("depth", F.min("drawdown").over(Window.partitionBy(*episode_keys)))
        .groupBy(*episode_keys)
        .agg(
            F.min(series.time).alias("start_date"),
            F.count(F.lit(1)).alias("n_days"),
            F.min(F.when(at_trough, F.col(series.time))).alias("trough_date"),
            F.min("depth").alias("depth"),
            F.max_by("_next_date", series.time).alias("recovery_date"),
        )
        .drop("_episode")
    )
