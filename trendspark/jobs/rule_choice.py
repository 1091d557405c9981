"""Walk-forward selection of trend rules: each year, trade the rule with the best Sharpe ratio over prior years."""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendspark.functions.aggregates import sharpe_ratio
from trendspark.functions.numeric import mean_non_null
from trendspark.functions.trading import position_size
from trendspark.jobs.running import run_concurrently
from trendspark.jobs.signal_store import SignalStore, open_market
from trendspark.operators import signals, strategy
from trendspark.operators.market import Market
from trendspark.operators.performance import (
    performance_report_for_labels,
    with_equity_curve,
)
from trendspark.operators.reshape import literal_rows
from trendspark.operators.series import Series
from trendspark.operators.signals import STANDARD_RULE, TrendRule
from trendspark.operators.strategy import LAGGED, PORTFOLIO_SERIES, PortfolioSpec
from trendspark.sources.bucketed import BucketedTable
from trendspark.sources.outputs import Outputs

SpeedPairs = tuple[tuple[int, int], ...]

# Default parameter grid: the standard rule first, then doubled time scales, shorter windows and a shorter volatility span.
SPEED_SETS = (
    STANDARD_RULE.speeds,
    tuple((2 * short, 2 * long) for short, long in STANDARD_RULE.speeds),
)
WINDOWS = ((63, 252), (21, 126))
SPANS = (60, 20)

# Sharpe ratios within this tolerance are treated as tied.
SHARPE_TIE_TOLERANCE = 1e-9

# Above these limits, the method that Spark generates for a pass is too large for the JIT compiler.
_SPEEDS_PER_PASS = 5
_SPEED_SETS_PER_PASS = 4

_RULE_SERIES = Series(("rule_no",))
_RULE_SCHEMA = "speeds array<array<int>>, price_window int, signal_window int, span int"


def run_rule_choice(
    spark: SparkSession,
    returns: str,
    output: str,
    speed_sets: tuple[SpeedPairs, ...] = SPEED_SETS,
    windows: SpeedPairs = WINDOWS,
    spans: tuple[int, ...] = SPANS,
) -> DataFrame:
    """Backtest every combination of speeds, (price, signal) windows and span, then run walk-forward selection.

    Rules are numbered with the speeds varying slowest. Each year uses the rule with the highest Sharpe ratio over
    all prior years, with ties broken by lowest rule number; signals are never reset. Writes ``rule_returns`` and
    ``rule_report`` for all rules, the yearly ``choices``, and the resulting ``portfolio_returns`` and ``report``.
    A restarted run reuses completed backtests. ``returns`` may be a signal store built with any rule.
    """
    rules = [
        TrendRule(speeds, *window, span)
        for speeds, window, span in product(speed_sets, windows, spans)
    ]
    market = open_market(spark, returns)
    outputs = Outputs.resume(spark, output, [returns], rules)
    rule_returns = outputs.once(
        "rule_returns", lambda: _backtest_rules(outputs, market, rules)
    )
    choices = outputs.once(
        "choices", lambda: _select_rules_by_year(rule_returns, rules)
    )

    selected = choices.filter("chosen").select("rule_no", "trade_year")
    portfolio = rule_returns.withColumn("trade_year", F.year("trade_date")).join(
        F.broadcast(selected), selected.columns
    )
    portfolio = portfolio.select(
        F.lit(LAGGED.name).alias("variant"),
        "trade_date",
        "rule_no",
        "n_assets",
        "port_ret",
    )
    portfolio = outputs.once(
        "portfolio_returns",
        lambda: with_equity_curve(portfolio, "port_ret", PORTFOLIO_SERIES),
    )
    labels = [{"rule_no": rule_no} for rule_no in range(len(rules))]
    run_concurrently(
        spark,
        outputs.step(
            "rule_report",
            lambda: performance_report_for_labels(rule_returns, "port_ret", labels),
        ),
        outputs.step("report", lambda: strategy.portfolio_report(portfolio, [LAGGED])),
    )
    return choices


def _backtest_rules(
    outputs: Outputs, market: Market, rules: Sequence[TrendRule]
) -> DataFrame:
    """Compute each rule's lagged portfolio returns.

    The feed is deduplicated once, and rules with the same windows share a pass over it.
    """
    max_rule_speeds = max(len(rule.speeds) for rule in rules)
    if isinstance(market, SignalStore):
        # The store's bucketing fixes the rows per task, so a pass cannot have more speeds than the largest rule.
        passes, observations = (
            _group_rules_into_passes(rules, max_rule_speeds),
            market.observations(),
        )
    else:
        passes = _group_rules_into_passes(rules, max(max_rule_speeds, _SPEEDS_PER_PASS))
        # More speeds mean wider rows, so use more tasks with fewer rows each.
        width_factor = (
            max(len(_distinct_speeds(pass_rules.values())) for pass_rules in passes)
            / max_rule_speeds
        )
        market.layout = market.layout._replace(
            n_tasks=math.ceil(market.layout.n_tasks * width_factor)
        )
        observations = _materialize_observations(outputs, market, rules)
    steps = [
        outputs.step(
            f"passes/{min(pass_rules)}",
            partial(_backtest_pass, observations, pass_rules, market.dates),
        )
        for pass_rules in passes
    ]
    return with_equity_curve(
        reduce(DataFrame.union, run_concurrently(outputs.spark, *steps)),
        "port_ret",
        _RULE_SERIES,
    )


def _group_rules_into_passes(
    rules: Sequence[TrendRule], max_speeds: int
) -> list[dict[int, TrendRule]]:
    """Group rules whose scores can be computed in a single pass. Each group is keyed by rule number."""

    def can_share_pass(*group: TrendRule) -> bool:
        short_scales = [short for short, _ in _distinct_speeds(group)]
        windows = {(rule.price_window, rule.signal_window) for rule in group}
        within_limits = (
            len(short_scales) <= max_speeds
            and len({_distinct_speeds([rule]) for rule in group})
            <= _SPEED_SETS_PER_PASS
        )
        # Score columns are named after their short time scale, so it must be unique within a pass.
        return (
            within_limits
            and len(windows) == 1
            and len(set(short_scales)) == len(short_scales)
        )

    passes: list[dict[int, TrendRule]] = []
    for rule_no, rule in enumerate(rules):
        for pass_rules in passes:
            if can_share_pass(rule, *pass_rules.values()):
                pass_rules[rule_no] = rule
                break
        else:
            passes.append({rule_no: rule})
    return passes


def _distinct_speeds(rules: Collection[TrendRule]) -> SpeedPairs:
    """Return the sorted, distinct speed pairs used by the rules."""
    return tuple(
        sorted({(short, long) for rule in rules for short, long in rule.speeds})
    )


def _materialize_observations(
    outputs: Outputs, market: Market, rules: Sequence[TrendRule]
) -> DataFrame:
    """Persist returns and volatilities, bucketed by the feed's deduplication shuffle so that no pass reshuffles them."""
    sigma_fields = [
        f"sigma_{span} double" for span in sorted({rule.span for rule in rules})
    ]
    schema = ", ".join(["asset string, trade_date date, ret double", *sigma_fields])
    n_buckets = market.layout.n_tasks
    # A restart on another cluster may use a different bucket count, in which case it must not reuse the old files.
    name = f"observations/{n_buckets}"
    table = BucketedTable(outputs.path(name), schema, "asset", "trade_date", n_buckets)
    columns = StructType.fromDDL(schema).names
    outputs.save_once(
        name,
        lambda _: table.write(
            _with_sigmas(market.observations(), rules).select(*columns)
        ),
    )
    return table.read(outputs.spark)


def _with_sigmas(df: DataFrame, rules: Collection[TrendRule]) -> DataFrame:
    """Add each rule's ``sigma_<span>`` column if it is missing."""
    for rule in rules:
        if f"sigma_{rule.span}" not in df.columns:
            df = signals.with_sigma(df, name=f"sigma_{rule.span}", span=rule.span)
    return df


def _backtest_pass(
    observations: DataFrame, rules: Mapping[int, TrendRule], dates: DataFrame
) -> DataFrame:
    """Backtest a group of rules, scoring all speeds in one pass. A rule's trend is the mean of its own scores."""
    combined_rule = replace(rules[min(rules)], speeds=_distinct_speeds(rules.values()))
    position_names = {
        rule_no: "_".join(["position", *rule.scores]) for rule_no, rule in rules.items()
    }
    positions = {
        position_names[rule_no]: position_size(mean_non_null(rule.scores))
        for rule_no, rule in rules.items()
    }
    df = signals.with_signals(observations, combined_rule).withColumns(positions)
    df = _with_sigmas(df.select(*observations.columns, *positions), rules.values())
    portfolios = [
        PortfolioSpec(
            {"rule_no": rule_no},
            LAGGED.exposure(position_names[rule_no], f"sigma_{rule.span}")
            * F.col("ret"),
        )
        for rule_no, rule in rules.items()
    ]
    return strategy.equal_weight_returns(df, portfolios, dates=dates)


def _select_rules_by_year(
    rule_returns: DataFrame, rules: Sequence[TrendRule]
) -> DataFrame:
    """Compute yearly statistics per rule and flag the rule with the best prior Sharpe ratio as ``chosen``.

    Each daily return contributes to its own year's return and to the prior Sharpe ratio of every later year.
    """
    year = F.year("trade_date")
    is_same_year = F.col("trade_year") == year
    current_ret = F.when(is_same_year, F.col("port_ret"))
    prior_ret = F.when(~is_same_year, F.col("port_ret"))
    yearly_stats = (
        rule_returns.withColumn("last_year", F.max(year).over(_RULE_SERIES.whole))
        .withColumn("trade_year", F.explode(F.sequence(year, "last_year")))
        .groupBy("rule_no", "trade_year")
        .agg(
            F.count(current_ret).alias("n_returns"),
            (F.product(1 + current_ret) - 1).alias("year_ret"),
            sharpe_ratio(prior_ret).alias("prior_sharpe"),
            F.bool_or(is_same_year).alias("has_dates"),
        )
        .filter("has_dates")
    )
    year_window = Window.partitionBy("trade_year")
    is_best = F.isnull("best") | (
        F.col("best") - F.col("prior_sharpe") <= SHARPE_TIE_TOLERANCE
    )
    return (
        yearly_stats.withColumn("best", F.max("prior_sharpe").over(year_window))
        .withColumn(
            "chosen",
            F.col("rule_no")
            == F.min(F.when(is_best, F.col("rule_no"))).over(year_window),
        )
        .withColumn(
            "rule",
            F.get(
                literal_rows([asdict(rule) for rule in rules], _RULE_SCHEMA), "rule_no"
            ),
        )
        .select(
            "rule_no",
            "trade_year",
            "rule.*",
            "n_returns",
            "year_ret",
            "prior_sharpe",
            "chosen",
        )
    )
