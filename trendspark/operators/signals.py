"""Compute prices, volatilities, trend scores and positions from observations.

The trend score is the multi-scale MACD signal of Baz et al. (2015). All steps are window
functions partitioned by series, so the whole pipeline needs a single shuffle.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions.numeric import count_non_null, mean_non_null, sum_non_null
from trendspark.functions.trading import position_size
from trendspark.operators.exponential import (
    alpha_from_centre_of_mass,
    ewm_mean,
    ewm_std,
    alpha_from_span,
)
from trendspark.operators.panel import DAY_KEY
from trendspark.operators.rolling import rolling_std, with_rolling_moments
from trendspark.operators.series import (
    ASSET_SERIES,
    CALENDAR_CLOCK,
    OBSERVATION_CLOCK,
    Clock,
    Series,
    cumulative_growth,
    row_clock_columns,
)

SIGNAL_COLUMNS = [*DAY_KEY, "price", "trend", "position"]

# The volatility used for position sizing has a span of 60 days. Ex-ante volatility, used only for
# reporting, has a centre of mass of 60 days and is annualized over the 261 weekdays of a year.
TRADING_SPAN = 60
EX_ANTE_CENTRE_OF_MASS = 60
WEEKDAYS_PER_YEAR = 261


@dataclass(frozen=True)
class TrendRule:
    """Trend parameters: the (short, long) MACD time scales, two normalization windows and the span of ``sigma``."""

    speeds: tuple[tuple[int, int], ...] = ((8, 24), (16, 48), (32, 96))
    price_window: int = 63
    signal_window: int = 252
    span: int = TRADING_SPAN

    def __post_init__(self):
        if len(set(self.scores)) != len(self.speeds):
            raise ValueError("each speed needs a short time scale of its own")

    @property
    def scales(self) -> list[int]:
        """The distinct time scales in ``speeds``, in ascending order."""
        return sorted({scale for speed in self.speeds for scale in speed})

    @property
    def scores(self) -> list[str]:
        """The columns that hold the fully normalized trend score for each speed."""
        return [f"y_{short}" for short, _ in self.speeds]

    @property
    def warm_up(self) -> int:
        """The number of prior observations that the two normalization windows need to produce a score."""
        return self.price_window + self.signal_window - 2


STANDARD_RULE = TrendRule()


def with_price(
    rows: DataFrame, series: Series = ASSET_SERIES, reset_first: bool = True
) -> DataFrame:
    """Add the observation index columns and ``price``, the running product of ``1 + ret``.

    With ``reset_first``, the first price is set to 1. Later prices still include the first
    return, so the change from the first to the second day spans two returns.
    """
    prices_df = rows.withColumns(
        row_clock_columns(series) | {"price": cumulative_growth("ret", series)}
    )
    if not reset_first:
        return prices_df
    is_first = F.col(OBSERVATION_CLOCK.tick) == 0
    return prices_df.withColumn(
        "price", F.when(is_first, 1.0).otherwise(F.col("price"))
    )


def with_sigma(
    rows: DataFrame,
    clock: Clock = CALENDAR_CLOCK,
    series: Series = ASSET_SERIES,
    name: str = "sigma",
    span: int = TRADING_SPAN,
) -> DataFrame:
    """Add the daily volatility used to scale positions."""
    return ewm_std(rows, "ret", alpha_from_span(span), name, clock, series)


def with_ex_ante_volatility(
    rows: DataFrame, series: Series = ASSET_SERIES
) -> DataFrame:
    """Add ``vol``, the annualized volatility computed over the observation index."""
    alpha = alpha_from_centre_of_mass(EX_ANTE_CENTRE_OF_MASS)
    daily_vol_df = ewm_std(rows, "ret", alpha, "vol", series=series)
    return daily_vol_df.withColumn("vol", F.col("vol") * math.sqrt(WEEKDAYS_PER_YEAR))


def with_price_means(
    prices_df: DataFrame, scales: Iterable[int], series: Series = ASSET_SERIES
) -> DataFrame:
    """Add ``mean_<scale>``, the exponentially weighted mean price with ``alpha = 1 / scale``, for each scale."""
    return ewm_mean(
        prices_df,
        "price",
        {f"mean_{scale}": 1 / scale for scale in scales},
        series=series,
    )


def with_macd(
    rows: DataFrame, rule: TrendRule = STANDARD_RULE, series: Series = ASSET_SERIES
) -> DataFrame:
    """Add ``price`` and, for each speed, ``macd_<short>_<long>``: the short minus the long moving average."""
    macd_columns = {
        f"macd_{short}_{long}": F.col(f"mean_{short}") - F.col(f"mean_{long}")
        for short, long in rule.speeds
    }
    means_df = with_price_means(with_price(rows, series), rule.scales, series)
    return means_df.withColumns(macd_columns).drop(
        *(f"mean_{scale}" for scale in rule.scales)
    )


def with_normalized_macd(
    rows: DataFrame,
    rule: TrendRule = STANDARD_RULE,
    series: Series = ASSET_SERIES,
    latest: Column | None = None,
) -> DataFrame:
    """Add each speed's MACD, normalized to be comparable across assets.

    ``q_<short>`` is the MACD divided by the rolling standard deviation of the price, and
    ``y_<short>`` is ``q_<short>`` divided by its own rolling standard deviation. Each is null
    when its window is incomplete or constant.

    For incremental updates, ``latest`` limits the output to that many trailing rows per series.
    The moving averages still use the full history, but the rolling windows process only those
    rows and their warm-up period.
    """
    macd_df = with_macd(rows, rule, series)
    rows_from_end = F.col(OBSERVATION_CLOCK.last) - F.col(OBSERVATION_CLOCK.tick)
    if latest is not None:
        macd_df = macd_df.filter(rows_from_end < latest + rule.warm_up)
    price_std = rolling_std("price", rule.price_window)
    scaled_macd = {
        f"q_{short}": F.try_divide(f"macd_{short}_{long}", price_std)
        for short, long in rule.speeds
    }
    scores = {
        score: F.try_divide(name, rolling_std(name, rule.signal_window))
        for score, name in zip(rule.scores, scaled_macd)
    }
    moments_df = with_rolling_moments(
        macd_df, ["price"], [rule.price_window], series=series
    )
    moments_df = moments_df.withColumns(scaled_macd)
    moments_df = with_rolling_moments(
        moments_df, list(scaled_macd), [rule.signal_window], series=series
    )
    scored_df = moments_df.withColumns(scores).select(
        *macd_df.columns, *scaled_macd, *scores
    )
    return scored_df if latest is None else scored_df.filter(rows_from_end < latest)


def with_signals(
    rows: DataFrame,
    rule: TrendRule = STANDARD_RULE,
    series: Series = ASSET_SERIES,
    latest: Column | None = None,
) -> DataFrame:
    """Add ``trend``, the mean of the non-null scores across speeds, and the resulting ``position``."""
    return (
        with_normalized_macd(rows, rule, series, latest)
        .withColumn("trend", mean_non_null(rule.scores))
        .withColumn("position", position_size("trend"))
    )


def signal_table(
    observations_df: DataFrame, rule: TrendRule = STANDARD_RULE
) -> DataFrame:
    """Return the price, trend and position for every observation."""
    return with_signals(observations_df, rule).select(*SIGNAL_COLUMNS)


def with_accumulated_trend(
    cells_df: DataFrame, cross_section: Series, rule: TrendRule = STANDARD_RULE
) -> DataFrame:
    """Add a ``trend`` and ``position`` that accumulate over each column and all preceding columns.

    ``cross_section`` partitions the cells by date and orders them by column. Each column adds
    its scores to a running pool and takes the pool's mean as its trend, which is then also
    added to the pool.

    Adding the mean multiplies the pool's sum by ``1 + 1 / pool_size``. Dividing each column's
    scores by the product of the preceding factors turns the recurrence into a running sum.
    """
    preceding_window = cross_section.ordered.rowsBetween(Window.unboundedPreceding, -1)
    n_scores = count_non_null(rule.scores)
    column_index = F.col(cross_section.time)
    n_trends = column_index - F.min(F.when(n_scores > 0, column_index)).over(
        cross_section.running
    )
    pool_size = F.col("_pool_size")
    growth = F.col("_growth")
    pool_sum = growth * F.sum(sum_non_null(rule.scores) / growth).over(
        cross_section.running
    )
    return (
        cells_df.withColumn(
            "_pool_size", F.sum(n_scores).over(cross_section.running) + n_trends
        )
        .withColumn(
            "_growth",
            F.coalesce(F.product(1 + 1 / pool_size).over(preceding_window), F.lit(1.0)),
        )
        .withColumn("trend", pool_sum / pool_size)
        .withColumn("position", position_size("trend"))
        .drop("_pool_size", "_growth")
    )


def compute_signal_changes(
    stored_df: DataFrame,
    observations_df: DataFrame,
    restarts_df: DataFrame,
    rule: TrendRule = STANDARD_RULE,
) -> DataFrame:
    """Return the inserts, updates and deletes that sync the stored signals with the current observations.

    ``restarts_df`` gives each affected asset's ``restart_date``. Signals never look ahead, so
    rows before that date cannot change and are excluded.
    """
    needs_recompute = F.col("trade_date") >= F.col("restart_date")
    old_df = (
        stored_df.join(restarts_df, "asset")
        .filter(needs_recompute)
        .select(*DAY_KEY, F.lit(True).alias("_old"))
    )
    history_df = observations_df.join(restarts_df, "asset").withColumn(
        "_due", F.count_if(needs_recompute).over(ASSET_SERIES.whole)
    )
    new_df = with_signals(history_df, rule, latest=F.col("_due")).select(
        *SIGNAL_COLUMNS, F.lit(True).alias("_new")
    )
    change_type = (
        F.when(F.isnull("_old"), "inserted")
        .when(F.isnull("_new"), "deleted")
        .otherwise("rewritten")
    )
    return new_df.join(old_df, DAY_KEY, "full_outer").select(
        *DAY_KEY, change_type.alias("outcome"), "price", "trend", "position"
    )
