"""Backtests of the trend rule and of externally generated signals and scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.jobs import files, rule_choice, rule_study
from trendspark.operators import (
    assets,
    backtests,
    model_trading,
    panel,
    performance,
    sequences,
    strategy,
)
from trendspark.operators.market import Market
from trendspark.operators.signals import STANDARD_RULE
from trendspark.operators.splits import TEST
from trendspark.operators.strategy import SAME_DAY
from trendspark.plans import inputs
from trendspark.plans.inputs import load_calendar_observations, run_job
from trendspark.sources.scratch import create_scratch_folder, materialize
from trendspark.sources.tables import (
    ASSET_LIST,
    DAILY_RETURNS,
    HOLDOUT_SCORES,
    PANEL_LINES,
    SPLIT_SIGNALS,
)


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute performance metrics for the volatility-targeted trend portfolio from raw returns."""
    return run_job(rule_study.run_backtest, spark, data_dir, DAILY_RETURNS)


def rule_strategy_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full rule-based study and return the manifest of its seven output tables."""
    return run_job(
        rule_study.run_rule_study, spark, data_dir, DAILY_RETURNS, ASSET_LIST
    )


def file_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each archived file as a separate asset universe and return its metrics."""
    return files.backtest_files(
        PANEL_LINES.load(spark, data_dir), create_scratch_folder(spark, "files")
    )


def target_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active asset's exposure and weight for the next trading session."""
    return run_job(rule_study.write_target_positions, spark, data_dir, DAILY_RETURNS)


def vol_target_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's volatility-targeted exposure and return, with and without look-ahead."""
    return strategy.strategy_returns(_load_exposures(spark, data_dir))


def portfolio_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equal-weight portfolio's daily return and equity curve."""
    market, exposures_df = _load_market_and_exposures(spark, data_dir)
    return strategy.portfolio_returns(exposures_df, market.dates)


def monthly_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio's last daily return, closing equity and compounded return per business month."""
    return strategy.monthly_portfolio(portfolio_return(spark, data_dir))


def yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio's performance metrics per calendar year."""
    return strategy.yearly_report(portfolio_return(spark, data_dir))


def asset_class_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a separate trend portfolio for each asset class and return its metrics."""
    members_df = assets.get_class_members(ASSET_LIST.load(spark, data_dir))
    market, exposures_df = _load_market_and_exposures(spark, data_dir)
    return backtests.backtest_by_asset_class(exposures_df, members_df, market.n_days)


def asset_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each asset's tradable trend strategy with buy-and-hold over the same dates."""
    return backtests.compare_with_buy_and_hold(_load_exposures(spark, data_dir))


def backtest_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio metrics for 24 combinations of speed, lag and volatility scaling."""
    market = inputs.market(spark, data_dir)
    return backtests.run_parameter_sweep(market.observations(), market.n_days)


def walk_forward_rule_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate eight trend rule candidates per year and flag the one with the best prior performance."""
    yearly_df = run_job(rule_choice.run_rule_choice, spark, data_dir, DAILY_RETURNS)
    speed_factor = (F.col("speeds")[0][0] / STANDARD_RULE.speeds[0][0]).cast("int")
    return yearly_df.withColumn("speeds", speed_factor).withColumnRenamed(
        "speeds", "speed_factor"
    )


def turnover_cost_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tradable portfolio's turnover and its metrics net of transaction costs."""
    market, exposures_df = _load_market_and_exposures(spark, data_dir)
    return backtests.backtest_with_costs(exposures_df, market.n_days)


def rolling_strategy_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling one-year realized volatility and Sharpe ratio of each asset's strategy."""
    return performance.rolling_risk(
        backtests.filter_traded_days(_load_exposures(spark, data_dir)), "strat_ret"
    )


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the drawdown episodes of each asset's trend strategy."""
    return performance.drawdown_episodes(
        backtests.filter_traded_days(_load_exposures(spark, data_dir)), "strat_ret"
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for a portfolio that uses the test split's external signals as positions."""
    signals_df = sequences.get_valid_signals(
        SPLIT_SIGNALS.load(spark, data_dir).filter(F.col("split") == TEST)
    )
    positions_df = signals_df.select(
        *panel.DAY_KEY, F.col("signal_value").alias("position")
    )
    return model_trading.forecast_backtest(inputs.market(spark, data_dir), positions_df)


def probability_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each classifier run's holdout probabilities and return metrics per asset."""
    scores_df = _load_scores(spark, data_dir)
    market_df = model_trading.market_of(inputs.market(spark, data_dir), scores_df)
    return model_trading.series_report(
        model_trading.probability_strategy(market_df, scores_df)
    )


def compare_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cumulative returns of each classifier strategy and the rule-based portfolio."""
    market, exposures_df = _load_market_and_exposures(spark, data_dir)
    daily_df = materialize(
        exposures_df.select(*panel.DAY_KEY, "ret", "sigma", SAME_DAY.exposure_column),
        "exposures",
    )
    model_strategy_df = model_trading.probability_strategy(
        daily_df, _load_scores(spark, data_dir)
    )
    model_returns_df = model_strategy_df.withColumn(
        "strat_ret", SAME_DAY.strategy_return
    )
    rule_returns_df = strategy.portfolio_returns(daily_df, market.dates, [SAME_DAY])
    return model_trading.compare_strategies(
        model_returns_df, rule_returns_df, model_trading.RUN_ASSET
    )


def _load_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    return strategy.apply_trend_strategy(load_calendar_observations(spark, data_dir))


def _load_market_and_exposures(
    spark: SparkSession, data_dir: str
) -> tuple[Market, DataFrame]:
    market = inputs.market(spark, data_dir)
    return market, strategy.apply_trend_strategy(market.observations())


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.drop_missing(
        HOLDOUT_SCORES.load(spark, data_dir).drop("label"), ["score"]
    ).distinct()
