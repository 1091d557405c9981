"""Convert positions into volatility-targeted returns and equal-weight portfolios."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions.aggregates import TRADING_DAYS, last_non_null
from trendspark.functions.numeric import ColumnOrName, as_column
from trendspark.functions.trading import volatility_scaled
from trendspark.operators.calendar import aggregate_by_month, to_monthly_series
from trendspark.operators.performance import (
    performance_report,
    performance_report_for_labels,
    with_equity_curve,
)
from trendspark.operators.reshape import stack
from trendspark.operators.series import ASSET_SERIES, Series, forward_fill
from trendspark.operators.signals import (
    STANDARD_RULE,
    TrendRule,
    with_sigma,
    with_signals,
)

TARGET_VOLATILITY = 0.15

PORTFOLIO_SERIES = Series(("variant",))


@dataclass(frozen=True)
class Variant:
    """Settings for converting positions into exposures.

    ``lag`` is the number of observations between sizing a position and earning its return. The
    volatility target applies to a horizon of ``periods`` days; ``target=None`` disables scaling.
    """

    name: str
    lag: int
    periods: int
    target: float | None = TARGET_VOLATILITY

    def size(
        self, position: ColumnOrName = "position", sigma: ColumnOrName = "sigma"
    ) -> Column:
        """Scale the position to the volatility target, if one is set."""
        if self.target is None:
            return as_column(position)
        return volatility_scaled(position, sigma, self.target, self.periods)

    def exposure(
        self,
        position: ColumnOrName = "position",
        sigma: ColumnOrName = "sigma",
        series: Series = ASSET_SERIES,
    ) -> Column:
        """Return the exposure applied to each row's return: the position size ``lag`` rows earlier."""
        size = self.size(position, sigma)
        return F.lag(size, self.lag).over(series.ordered) if self.lag else size

    @property
    def exposure_column(self) -> str:
        """Name of the column that :func:`with_exposures` adds for this variant."""
        return f"exposure_{self.name}"

    @property
    def strategy_return(self) -> Column:
        """Strategy return expression for the output of :func:`with_exposures`."""
        return F.col(self.exposure_column) * F.col("ret")


# Targets daily volatility. Sizing uses the same day's return (look-ahead bias), so it is a non-tradable benchmark.
SAME_DAY = Variant("same_day", lag=0, periods=1)
# Targets annual volatility. Sizing uses the previous close, so it is tradable.
LAGGED = Variant("lagged", lag=1, periods=TRADING_DAYS)
VARIANTS = (SAME_DAY, LAGGED)


@dataclass(frozen=True)
class PortfolioSpec:
    """A portfolio's output labels and per-asset return expression."""

    labels: Mapping[str, object]
    ret: Column


def with_exposures(
    df: DataFrame, variants: Sequence[Variant] = VARIANTS, series: Series = ASSET_SERIES
) -> DataFrame:
    """Add an exposure column per variant. Requires the ``position`` and ``sigma`` columns."""
    return df.withColumns(
        {
            variant.exposure_column: variant.exposure(series=series)
            for variant in variants
        }
    )


def apply_trend_strategy(
    observations_df: DataFrame,
    variants: Sequence[Variant] = VARIANTS,
    rule: TrendRule = STANDARD_RULE,
) -> DataFrame:
    """Add signals, volatility and exposures to observations indexed by the trading calendar."""
    return with_exposures(
        with_sigma(with_signals(observations_df, rule), span=rule.span), variants
    )


def strategy_returns(
    exposures_df: DataFrame, variants: Sequence[Variant] = VARIANTS
) -> DataFrame:
    """Unpivot to one row per variant and observation, with ``exposure`` and ``strat_ret``."""
    row_specs = (
        {
            "variant": variant.name,
            "exposure": F.col(variant.exposure_column),
            "strat_ret": variant.strategy_return,
        }
        for variant in variants
    )
    return stack(exposures_df, ["asset", "trade_date"], row_specs).select(
        "variant", "asset", "trade_date", "exposure", "strat_ret"
    )


def build_variant_portfolios(
    variants: Sequence[Variant] = VARIANTS,
) -> list[PortfolioSpec]:
    """Build one portfolio spec per variant, labelled by a ``variant`` column."""
    return [
        PortfolioSpec({"variant": variant.name}, variant.strategy_return)
        for variant in variants
    ]


def equal_weight_returns(
    df: DataFrame,
    portfolios: Sequence[PortfolioSpec],
    by: Sequence[str] = (),
    dates: DataFrame | None = None,
) -> DataFrame:
    """Compute each portfolio's daily ``port_ret`` as the mean of its ``n_assets`` non-null returns.

    Portfolios are aggregated in wide format and then unpivoted, so adding portfolios does not
    multiply the input rows of the hash aggregation. Every date in ``dates`` appears in the
    output, even if no asset has data for it.
    """
    group_cols = [*by, "trade_date"]
    returns_df = df.select(
        *group_cols, *(spec.ret.alias(f"ret_{i}") for i, spec in enumerate(portfolios))
    )
    if dates is not None:
        returns_df = returns_df.unionByName(
            dates.select(*group_cols), allowMissingColumns=True
        )
    daily_df = returns_df.groupBy(*group_cols).agg(
        *(F.count(f"ret_{i}").alias(f"n_{i}") for i in range(len(portfolios))),
        *(F.sum(f"ret_{i}").alias(f"sum_{i}") for i in range(len(portfolios))),
    )
    row_specs = (
        {
            **spec.labels,
            "n_assets": F.col(f"n_{i}"),
            "port_ret": F.try_divide(f"sum_{i}", f"n_{i}"),
        }
        for i, spec in enumerate(portfolios)
    )
    return stack(daily_df, group_cols, row_specs).select(
        *by, *portfolios[0].labels, "trade_date", "n_assets", "port_ret"
    )


def portfolio_returns(
    exposures_df: DataFrame, dates: DataFrame, variants: Sequence[Variant] = VARIANTS
) -> DataFrame:
    """Compute each variant's daily portfolio return and equity curve for every date in ``dates``."""
    daily_df = equal_weight_returns(
        exposures_df, build_variant_portfolios(variants), dates=dates
    )
    return with_equity_curve(daily_df, "port_ret", PORTFOLIO_SERIES)


def portfolio_report(
    portfolio_df: DataFrame,
    variants: Sequence[Variant] = VARIANTS,
    n_days: Column | None = None,
) -> DataFrame:
    """Compute performance metrics from each variant's daily ``port_ret``."""
    labels = [{"variant": variant.name} for variant in variants]
    return performance_report_for_labels(
        portfolio_df, "port_ret", labels, n_days=n_days
    )


def yearly_report(portfolio_df: DataFrame) -> DataFrame:
    """Compute performance metrics per calendar year, resetting equity and its peak to 1 each year."""
    with_year_df = portfolio_df.withColumn("trade_year", F.year("trade_date"))
    return performance_report(
        with_year_df, "port_ret", Series(("variant", "trade_year"))
    )


def monthly_portfolio(portfolio_df: DataFrame) -> DataFrame:
    """Compute the last daily return, closing equity and compounded return per business month."""
    aggregations = {
        "last_ret": last_non_null("port_ret", "trade_date"),
        "equity": last_non_null("equity", "trade_date"),
        "month_ret": F.product(1 + F.col("port_ret")) - 1,
    }
    monthly_df = aggregate_by_month(portfolio_df, aggregations, PORTFOLIO_SERIES)
    return forward_fill(
        monthly_df, ["last_ret", "equity"], to_monthly_series(PORTFOLIO_SERIES)
    )
