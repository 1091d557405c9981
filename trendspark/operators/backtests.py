"""Trend rule backtests by asset class, asset and file, plus parameter sweeps and transaction costs."""

import datetime
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions.aggregates import TRADING_DAYS
from trendspark.functions.trading import position_size
from trendspark.operators import panel, signals, strategy
from trendspark.operators.market import Market
from trendspark.operators.partitioning import (
    repartition_by_series,
    estimate_series_partitions,
)
from trendspark.operators.performance import (
    performance_report,
    performance_report_for_labels,
    with_equity_curve,
)
from trendspark.operators.reshape import stack, drop_nulls_without_pushdown
from trendspark.operators.series import (
    ASSET_SERIES,
    CALENDAR_CLOCK,
    Series,
    with_row_clock,
)
from trendspark.operators.signals import STANDARD_RULE, TrendRule
from trendspark.operators.strategy import (
    LAGGED,
    SAME_DAY,
    TARGET_VOLATILITY,
    PortfolioSpec,
    Variant,
)
from trendspark.sources.scratch import materialize

COSTS_BPS = (0, 1, 2, 5, 10)

# Parameter grid for the sweep: the score column for each speed, the lags, and each scaling's
# (volatility target, target horizon in days).
SWEEP_SPEEDS = {"fast": "y_8", "medium": "y_16", "slow": "y_32", "blend": "trend"}
SWEEP_LAGS = (0, 1)
SWEEP_SCALINGS = {
    "none": (None, 1),
    "daily": (TARGET_VOLATILITY, 1),
    "annual": (TARGET_VOLATILITY, TRADING_DAYS),
}

FILE_SERIES = Series(("file_id",))
FILE_COLUMN_SERIES = Series(("file_id", "asset_ord"))
FILE_LINE_SERIES = Series(("file_id", "trade_date"), "asset_ord")


def filter_traded_days(exposures: DataFrame) -> DataFrame:
    """Add ``strat_ret`` and keep the days on which the tradable strategy held a position."""
    return exposures.withColumn("strat_ret", LAGGED.strategy_return).filter(
        F.isnotnull("strat_ret")
    )


def backtest_by_asset_class(
    exposures: DataFrame, members: DataFrame, n_days: Column
) -> DataFrame:
    """Compute the metrics of an equal-weight portfolio for each asset class and variant.

    Every asset has exactly one first observation, so counting first observations gives the
    number of assets per class in the same pass.
    """
    portfolios = strategy.build_variant_portfolios()
    daily = (
        exposures.join(members, "asset")
        .groupBy("asset_class", "trade_date")
        .agg(
            F.count_if(F.col("obs_idx") == 0).alias("n_opened"),
            *(
                F.avg(portfolio.ret).alias(f"ret_{i}")
                for i, portfolio in enumerate(portfolios)
            ),
        )
    )
    cases = (
        {**portfolio.labels, "port_ret": F.col(f"ret_{i}")}
        for i, portfolio in enumerate(portfolios)
    )
    return performance_report(
        stack(daily, ["asset_class", "trade_date", "n_opened"], cases),
        "port_ret",
        Series(("asset_class", "variant")),
        n_days,
        extras=[F.sum("n_opened").alias("n_assets")],
    )


def compare_with_buy_and_hold(exposures: DataFrame) -> DataFrame:
    """Compute per-asset metrics for the tradable strategy and for buy-and-hold over the same days."""
    cases = [
        {"strategy": "trend", "ret": F.col("strat_ret")},
        {"strategy": "hold", "ret": F.col("ret")},
    ]
    stacked_returns = stack(
        filter_traded_days(exposures), ["asset", "trade_date"], cases
    )
    return performance_report(stacked_returns, "ret", Series(("asset", "strategy")))


def run_parameter_sweep(observations: DataFrame, n_days: Column) -> DataFrame:
    """Compute portfolio metrics for every combination of speed, lag and scaling in one pass over the data."""
    positions = {
        f"position_{speed}": position_size(score)
        for speed, score in SWEEP_SPEEDS.items()
    }
    positions_df = signals.with_sigma(signals.with_signals(observations)).withColumns(
        positions
    )
    portfolios = []
    for speed, lag, scaling in product(SWEEP_SPEEDS, SWEEP_LAGS, SWEEP_SCALINGS):
        target, periods = SWEEP_SCALINGS[scaling]
        exposure = Variant(scaling, lag, periods, target).exposure(f"position_{speed}")
        labels = {"speed": speed, "lag_obs": lag, "scaling": scaling}
        portfolios.append(PortfolioSpec(labels, exposure * F.col("ret")))
    daily = strategy.equal_weight_returns(positions_df, portfolios)
    return performance_report_for_labels(
        daily, "port_ret", [portfolio.labels for portfolio in portfolios], n_days=n_days
    )


def backtest_with_costs(
    exposures: DataFrame, n_days: Column, costs_bps: Sequence[int] = COSTS_BPS
) -> DataFrame:
    """Compute the tradable portfolio's turnover and net metrics at each transaction cost level.

    Costs are linear in turnover, so they are applied to the daily means rather than to every row.
    """
    exposure = F.col(LAGGED.exposure_column)
    prev_exposure = F.coalesce(F.lag(exposure).over(ASSET_SERIES.ordered), F.lit(0.0))
    daily = (
        filter_traded_days(
            exposures.withColumn("turnover", F.abs(exposure - prev_exposure))
        )
        .groupBy("trade_date")
        .agg(F.avg("strat_ret").alias("gross"), F.avg("turnover").alias("turnover"))
    )
    cases = (
        {"cost_bps": cost, "net": F.col("gross") - F.col("turnover") * (cost / 10_000)}
        for cost in costs_bps
    )
    return performance_report_for_labels(
        stack(daily, ["trade_date", "turnover"], cases),
        "net",
        [{"cost_bps": cost} for cost in costs_bps],
        n_days=n_days,
        extras=[F.avg("turnover").alias("mean_turnover")],
    )


def build_target_portfolio(
    feed: DataFrame, as_of: datetime.date | None, rule: TrendRule = STANDARD_RULE
) -> DataFrame:
    """Return the target exposures and portfolio weights for the session after ``as_of``.

    Only assets with a return, a position and a positive volatility on that date are included.
    """
    feed_to_date = feed.filter(F.col("trade_date") <= F.lit(as_of))
    active_assets = panel.observations(feed.filter(F.col("trade_date") == F.lit(as_of)))
    history = signals.with_sigma(
        Market(feed_to_date).observations(active_assets), span=rule.span
    )
    return compute_target_weights(signals.with_signals(history, rule, latest=F.lit(1)))


def compute_target_weights(latest_signals: DataFrame) -> DataFrame:
    """Compute the next session's portfolio weights from a single date's signals and volatilities."""
    exposures = latest_signals.select(
        *panel.DAY_KEY, "trend", "position", "sigma", LAGGED.size().alias("exposure")
    )
    portfolio = materialize(
        drop_nulls_without_pushdown(exposures, ["exposure"]), "book"
    )
    return portfolio.withColumn(
        "weight", F.col("exposure") / portfolio.agg(F.count(F.lit(1))).scalar()
    )


def compute_file_signals(
    file_panel: DataFrame, rule: TrendRule = STANDARD_RULE
) -> DataFrame:
    """Compute accumulated trend, position and volatility for every cell of wide-format return files.

    Each file is a separate asset universe. Every column has a cell on each of the file's dates, so
    numbering a column's cells gives the file's calendar without a join. The cells are counted
    first to choose the number of partitions.
    """
    n_partitions = estimate_series_partitions(
        file_panel.sparkSession, file_panel.count()
    )
    cells = with_row_clock(
        repartition_by_series(file_panel, FILE_COLUMN_SERIES.keys, n_partitions),
        FILE_COLUMN_SERIES,
        CALENDAR_CLOCK,
    )
    scored = signals.with_normalized_macd(
        cells.filter(F.isnotnull("ret")), rule, FILE_COLUMN_SERIES
    )
    all_cells = signals.with_sigma(
        scored, series=FILE_COLUMN_SERIES, span=rule.span
    ).unionByName(file_panel.filter(F.isnull("ret")), allowMissingColumns=True)
    return signals.with_accumulated_trend(
        repartition_by_series(all_cells, FILE_LINE_SERIES.keys, n_partitions),
        FILE_LINE_SERIES,
        rule,
    )


def build_file_portfolios(
    file_panel: DataFrame, rule: TrendRule = STANDARD_RULE
) -> DataFrame:
    """Compute each file's daily portfolio return (same-day variant), equity curve and ``n_columns``."""
    daily = (
        compute_file_signals(file_panel, rule)
        .groupBy("file_id", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("n_columns"),
            F.avg(SAME_DAY.size() * F.col("ret")).alias("port_ret"),
        )
    )
    return with_equity_curve(daily, "port_ret", FILE_SERIES)


def build_file_report(portfolios: DataFrame) -> DataFrame:
    """Compute the six performance metrics for each portfolio from :func:`build_file_portfolios`."""
    n_assets = F.max("n_columns").alias("n_assets")
    return performance_report(portfolios, "port_ret", FILE_SERIES, extras=[n_assets])
