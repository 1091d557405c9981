"""The rule-based study: asset statistics, trend signals and the portfolio backtest.

``returns`` is a feed or a signal store. Only the performance report needs a feed, as it counts days without a return.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from trendspark.functions.trading import position_size
from trendspark.jobs.running import run_concurrently
from trendspark.jobs.signal_store import SignalStore, open_market
from trendspark.operators import (
    backtests,
    panel,
    performance,
    signals,
    statistics,
    strategy,
)
from trendspark.operators.market import Market
from trendspark.operators.signals import STANDARD_RULE, TrendRule
from trendspark.operators.strategy import TARGET_VOLATILITY, VARIANTS, Variant
from trendspark.sources import filesystem
from trendspark.sources.bucketed import BucketedTable
from trendspark.sources.outputs import Outputs
from trendspark.sources.scratch import materialize
from trendspark.sources.tables import ASSET_LIST, DAILY_RETURNS

STUDY_TABLES = (
    "asset_summary",
    "monthly_asset_panel",
    "signal_table",
    "vol_target_return",
    "portfolio_return",
    "monthly_portfolio",
    "momentum_backtest",
)

_TREND_COLUMNS = (*panel.DAY_KEY, "ret", "trend", "sigma")
_TREND_SCHEMA = "asset string, trade_date date, ret double, trend double, sigma double"


def write_asset_summary(
    spark: SparkSession, returns: str, assets: str, output: str
) -> DataFrame:
    """Write the sorted ``asset_summary`` CSV report, overwriting any existing one."""
    observations = open_market(spark, returns).returns()
    summary = statistics.asset_summary(observations, ASSET_LIST.read(spark, assets))
    summary = materialize(summary, "summary")
    Outputs(spark, output).write_csv("asset_summary", summary.orderBy("row_no"))
    return summary


def write_performance_report(
    spark: SparkSession, returns: str, output: str
) -> DataFrame:
    """Write the six buy-and-hold metrics for each asset to the ``performance`` CSV report."""
    current_panel = panel.build_current_panel(DAILY_RETURNS.read(spark, returns))
    return Outputs(spark, output).write_csv(
        "performance", performance.performance_report(current_panel)
    )


def write_monthly_panel(spark: SparkSession, returns: str, output: str) -> DataFrame:
    """Write the ``monthly_asset_panel`` table, overwriting any existing one."""
    observations = open_market(spark, returns).returns()
    return Outputs(spark, output).write(
        "monthly_asset_panel", statistics.monthly_asset_panel(observations)
    )


def write_signal_table(
    spark: SparkSession, returns: str, output: str, rule: TrendRule = STANDARD_RULE
) -> DataFrame:
    """Write the ``signal_table``, overwriting any existing one; records without a date go to ``quarantine``."""
    market = open_market(spark, returns)
    outputs = Outputs(spark, output)
    signal_table, _ = run_concurrently(
        spark,
        lambda: outputs.write("signal_table", market.signal_table(rule)),
        lambda: outputs.write("quarantine", market.undated()),
    )
    return signal_table


def run_backtest(
    spark: SparkSession,
    returns: str,
    output: str,
    target_volatility: float | None = TARGET_VOLATILITY,
    variant: str | None = None,
    rule: TrendRule = STANDARD_RULE,
) -> DataFrame:
    """Backtest the trend portfolio and write ``signals``, ``portfolio_returns`` and the ``report``.

    ``variant`` is ``same_day`` or ``lagged``; by default both run. Without a volatility target, positions are
    not scaled. Every run overwrites all outputs and writes the report last. ``returns`` may be a signal store.
    """
    variants = [
        replace(v, target=target_volatility)
        for v in VARIANTS
        if variant in (None, v.name)
    ]
    if not variants:
        raise ValueError(
            f"variant must be one of {[v.name for v in VARIANTS]}, not {variant!r}"
        )
    market = open_market(spark, returns)
    outputs = Outputs(spark, output)
    exposures, _ = run_concurrently(
        spark,
        lambda: outputs.write(
            "signals", _signals_with_exposures(market, variants, rule)
        ),
        lambda: outputs.write("quarantine", market.undated()),
    )
    daily_returns = strategy.portfolio_returns(exposures, market.dates, variants)
    daily_returns = outputs.write("portfolio_returns", daily_returns)
    return outputs.write("report", strategy.portfolio_report(daily_returns, variants))


def write_target_positions(
    spark: SparkSession, returns: str, output: str, rule: TrendRule = STANDARD_RULE
) -> DataFrame:
    """Write the next trading session's target portfolio to ``books/<latest date>``, preserving other dates."""
    market = open_market(spark, returns)
    if isinstance(market, SignalStore):
        as_of = market.dates.agg(F.max("trade_date")).first()[0]
        portfolio = backtests.compute_target_weights(
            market.signals(rule).filter(F.col("trade_date") == F.lit(as_of))
        )
    else:
        as_of = market.feed.agg(F.max("trade_date")).first()[0]
        portfolio = backtests.build_target_portfolio(market.feed, as_of, rule)
    return (
        Outputs(spark, output).write(f"books/{as_of}", portfolio)
        if as_of
        else portfolio
    )


def run_rule_study(
    spark: SparkSession,
    returns: str,
    assets: str,
    output: str,
    rule: TrendRule = STANDARD_RULE,
) -> DataFrame:
    """Write the seven tables of the rule-based study and return their manifest.

    A rerun on the same inputs reuses completed tables and builds only the remaining ones.
    """
    market = open_market(spark, returns)
    listings = ASSET_LIST.read(spark, assets)
    outputs = Outputs.resume(spark, output, [returns, assets], rule)
    trends, _ = run_concurrently(
        spark,
        lambda: _materialize_trends(outputs, market, rule),
        outputs.step("quarantine", market.undated),
    )
    observations = trends.select(*panel.DAY_KEY, "ret")
    exposures = strategy.with_exposures(trends, VARIANTS)

    def write_portfolio_tables() -> None:
        daily_returns = outputs.once(
            "portfolio_return",
            lambda: strategy.portfolio_returns(exposures, market.dates),
        )
        run_concurrently(
            spark,
            outputs.step(
                "monthly_portfolio", lambda: strategy.monthly_portfolio(daily_returns)
            ),
            outputs.step(
                "momentum_backtest", lambda: strategy.portfolio_report(daily_returns)
            ),
        )

    run_concurrently(
        spark,
        write_portfolio_tables,
        outputs.step("signal_table", lambda: exposures.select(*signals.SIGNAL_COLUMNS)),
        outputs.step("vol_target_return", lambda: strategy.strategy_returns(exposures)),
        outputs.step(
            "asset_summary", lambda: statistics.asset_summary(observations, listings)
        ),
        outputs.step(
            "monthly_asset_panel", lambda: statistics.monthly_asset_panel(observations)
        ),
    )
    return reduce(
        DataFrame.unionByName,
        (_summarize_table(name, outputs.read(name)) for name in STUDY_TABLES),
    )


def _materialize_trends(outputs: Outputs, market: Market, rule: TrendRule) -> DataFrame:
    """Return the signals with ``ret`` and ``sigma``, bucketed by asset so that downstream tables avoid a shuffle.

    Prices and positions are cheaper to recompute than to store.
    """
    if isinstance(market, SignalStore):
        return market.signals(rule)
    spark = outputs.spark
    bucket_count_path = outputs.path("_trend_buckets")

    def get_table(path: str) -> BucketedTable:
        return BucketedTable(
            path,
            _TREND_SCHEMA,
            *panel.DAY_KEY,
            int(filesystem.read_text(spark, bucket_count_path)),
        )

    def write_trends(path: str) -> None:
        filesystem.write_text(spark, bucket_count_path, str(market.layout.n_tasks))
        get_table(path).write(market.exposures(VARIANTS, rule).select(*_TREND_COLUMNS))

    trends = get_table(outputs.save_once("trends", write_trends)).read(spark)
    return signals.with_price(trends).withColumn("position", position_size("trend"))


def _signals_with_exposures(
    market: Market, variants: Sequence[Variant], rule: TrendRule
) -> DataFrame:
    """Return the signals with every column that depends on asset history, so downstream steps only aggregate."""
    return market.exposures(variants, rule).select(
        *signals.SIGNAL_COLUMNS,
        "ret",
        "sigma",
        *(variant.exposure_column for variant in variants),
    )


def _summarize_table(name: str, df: DataFrame) -> DataFrame:
    date_cols = [
        F.col(field.name) for field in df.schema if field.dataType == DateType()
    ]
    date_col = date_cols[0] if date_cols else F.lit(None).cast("date")
    n_assets = (
        F.count_distinct("asset")
        if "asset" in df.columns
        else F.lit(None).cast("bigint")
    )
    return df.agg(
        F.lit(name).alias("output_name"),
        F.count(F.lit(1)).alias("n_rows"),
        n_assets.alias("n_assets"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    )
