"""Row-level trading rules that convert trend scores and probabilities into positions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendspark.functions.aggregates import TRADING_DAYS
from trendspark.functions.numeric import ColumnOrName, as_column, finite_or_null

UP = 1
DOWN = -1

# Scales the response curve so that its peak, at a trend of sqrt(2), is a position just below 1.
RESPONSE_SCALE = 0.89


def position_size(trend: ColumnOrName) -> Column:
    """Map a trend score to a position that grows with the trend, then decays for extreme scores."""
    trend = as_column(trend)
    return trend * F.exp(trend * trend / -4) / RESPONSE_SCALE


def direction(score: ColumnOrName, threshold: Column | float = 0.0) -> Column:
    """Return ``UP`` for a score strictly above the threshold and ``DOWN`` otherwise, preserving nulls."""
    score = as_column(score)
    return F.when(score > threshold, UP).when(score.isNotNull(), DOWN)


def signed_position(probability: ColumnOrName) -> Column:
    """Map the probability of an uptrend to a position from -1 (fully short) to 1 (fully long)."""
    return 2 * as_column(probability) - 1


def volatility_scaled(
    position: ColumnOrName, sigma: ColumnOrName, target_volatility: float, periods: int
) -> Column:
    """Scale a position to the target volatility over ``periods`` days.

    ``sigma`` is the daily volatility. If it is zero, leverage is undefined and the
    result is null.
    """
    return F.try_divide(
        as_column(position) * (target_volatility / math.sqrt(periods)), sigma
    )


def annual_return(
    equity: ColumnOrName, days: ColumnOrName, periods: int = TRADING_DAYS
) -> Column:
    """Compute the compound annual growth rate from 1 to ``equity`` over ``days``; null if equity is negative."""
    equity = as_column(equity)
    return F.when(
        equity >= 0,
        finite_or_null(F.pow(equity, F.try_divide(F.lit(periods), days)) - 1),
    )


def calmar_ratio(cagr: ColumnOrName, max_drawdown: ColumnOrName) -> Column:
    """Divide annualized return by absolute maximum drawdown; null if there is no drawdown."""
    return finite_or_null(F.try_divide(cagr, F.abs(max_drawdown)))
