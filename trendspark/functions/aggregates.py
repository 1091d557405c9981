"""Sample statistics and risk ratios for use inside ``agg``. All functions ignore nulls."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendspark.functions.numeric import ColumnOrName, as_column, finite_or_null

TRADING_DAYS = 252


def is_non_constant(value: ColumnOrName) -> Column:
    """Return whether the group has more than one distinct value.

    Merging partial aggregates can give a constant column a standard deviation of about 1e-17,
    making any ratio that divides by it meaningless. Comparing min and max is exact.
    """
    return F.min(value) < F.max(value)


def last_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Return the latest non-null value according to ``order_by``."""
    return F.max_by(value, F.when(F.isnotnull(value), as_column(order_by)))


def sample_stddev(value: ColumnOrName) -> Column:
    """Return the sample standard deviation: null for fewer than two values, exactly 0 if constant."""
    return F.when(is_non_constant(value), finite_or_null(F.stddev_samp(value))).when(
        F.count(value) > 1, 0.0
    )


def population_scale(value: ColumnOrName) -> Column:
    """Return the population standard deviation, or 1 for a constant column to avoid division by zero."""
    return F.when(is_non_constant(value), F.stddev_pop(value)).otherwise(1.0)


def sample_skewness(value: ColumnOrName) -> Column:
    """Return bias-corrected skewness (Spark's is the population form). Requires at least three values."""
    n = F.count(value).cast("double")
    corrected = F.skewness(value) * F.try_divide(F.sqrt(n * (n - 1)), n - 2)
    return F.when((n >= 3) & is_non_constant(value), finite_or_null(corrected))


def sample_kurtosis(value: ColumnOrName) -> Column:
    """Return bias-corrected excess kurtosis (Spark's is the population form). Requires at least four values."""
    n = F.count(value).cast("double")
    corrected = F.try_divide(
        ((n + 1) * F.kurtosis(value) + 6) * (n - 1), (n - 2) * (n - 3)
    )
    return F.when((n >= 4) & is_non_constant(value), finite_or_null(corrected))


def annual_mean(ret: ColumnOrName, periods: int = TRADING_DAYS) -> Column:
    """Compute the annualized arithmetic mean return."""
    return finite_or_null(F.avg(ret) * periods)


def annual_volatility(ret: ColumnOrName, periods: int = TRADING_DAYS) -> Column:
    """Compute the annualized sample standard deviation of returns."""
    return sample_stddev(ret) * math.sqrt(periods)


def sharpe_ratio(ret: ColumnOrName, periods: int = TRADING_DAYS) -> Column:
    """Divide annualized mean return by annualized volatility, assuming a risk-free rate of zero."""
    return F.try_divide(annual_mean(ret, periods), annual_volatility(ret, periods))


def sortino_ratio(ret: ColumnOrName, periods: int = TRADING_DAYS) -> Column:
    """Divide annualized mean return by annualized downside deviation, which counts gains as zero losses."""
    ret = as_column(ret)
    squared_loss = F.when(ret >= 0, 0.0).otherwise(ret * ret)
    downside_deviation = finite_or_null(F.sqrt(F.avg(squared_loss) * periods))
    return F.try_divide(annual_mean(ret, periods), downside_deviation)
