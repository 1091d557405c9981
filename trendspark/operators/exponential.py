"""Exponentially weighted means and standard deviations over a series' full history.

Spark has no built-in window function for these. They are ratios of weighted sums, so
decaying old weights is equivalent to growing new ones: assign each row the fixed weight
``(1 - alpha) ** -tick`` and compute ordinary running sums.

Growing weights overflow after a few thousand ticks. The clock is therefore split into
blocks, each with weights normalized to 1 at its centre, and every row is replicated into the
later blocks in which its weight has not yet underflowed. At the time scales used for trend
following a block spans decades, so most series need no replication.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.functions.numeric import floor_divide
from trendspark.operators.series import ASSET_SERIES, OBSERVATION_CLOCK, Clock, Series

# Weights within a block stay between 1e-200 and 1e200, leaving headroom to multiply by the values.
_LOG_WEIGHT_RANGE = 2 * math.log(1e200)
_LOG_UNDERFLOW = -math.log(math.ulp(0.0))


def alpha_from_span(span: float) -> float:
    """Return the smoothing factor of an exponential window with the given span."""
    return 2 / (span + 1)


def alpha_from_centre_of_mass(centre_of_mass: float) -> float:
    """Return the smoothing factor for the given centre of mass (weighted mean lag)."""
    return 1 / (centre_of_mass + 1)


def ewm_mean(
    df: DataFrame,
    column: str,
    alphas: Mapping[str, float],
    clock: Clock = OBSERVATION_CLOCK,
    series: Series = ASSET_SERIES,
) -> DataFrame:
    """Add an exponentially weighted mean of ``column`` per entry of ``alphas``, in one window pass.

    A value that is ``age`` ticks old has weight ``(1 - alpha) ** age``; nulls have zero weight.
    """
    rates = {name: _decay_rate(alpha) for name, alpha in alphas.items()}
    blocks = _DecayBlocks(
        clock, series, fastest=max(rates.values()), slowest=min(rates.values())
    )
    weighted = blocks.replay(df).withColumns(
        {f"_weight_{name}": blocks.weight(column, rate) for name, rate in rates.items()}
    )
    means = {
        name: F.try_divide(
            F.sum(F.col(f"_weight_{name}") * F.col(column)).over(blocks.through_now),
            F.sum(f"_weight_{name}").over(blocks.through_now),
        )
        for name in rates
    }
    return weighted.withColumns(means).filter(blocks.is_own).select(*df.columns, *means)


def ewm_std(
    df: DataFrame,
    column: str,
    alpha: float,
    output_col: str,
    clock: Clock = OBSERVATION_CLOCK,
    series: Series = ASSET_SERIES,
) -> DataFrame:
    """Add the bias-corrected exponentially weighted standard deviation of ``column`` as ``output_col``.

    The result is null until there are two values and exactly 0 while all values are equal. Each
    value is compared with the mean of the preceding values, as in Welford's method. Only non-negative
    terms are summed, which avoids catastrophic cancellation after long gaps or constant runs.
    """
    rate = _decay_rate(alpha)
    # Products of two weights are summed as well, and they grow twice as fast.
    blocks = _DecayBlocks(clock, series, fastest=2 * rate, slowest=rate)
    value = F.col(column)
    weight = F.col("_weight")
    prior_weight = F.col("_old_weight")
    history = (
        blocks.replay(df)
        .withColumn("_weight", blocks.weight(column, rate))
        .withColumns(
            {
                "_old_weight": F.sum(weight).over(blocks.before_now),
                "_old_sum": F.sum(weight * value).over(blocks.before_now),
                "_old_min": F.min(value).over(blocks.before_now),
                "_old_max": F.max(value).over(blocks.before_now),
            }
        )
    )
    prior_mean = F.greatest(
        "_old_min", F.least("_old_max", F.try_divide("_old_sum", prior_weight))
    )
    pair_weight = weight * prior_weight
    weighted_sq_dev = F.try_divide(pair_weight, weight + prior_weight) * F.pow(
        value - prior_mean, 2
    )
    variance = F.try_divide(
        F.sum(weighted_sq_dev).over(blocks.through_now)
        * F.sum(weight).over(blocks.through_now),
        2 * F.sum(pair_weight).over(blocks.through_now),
    )
    return (
        history.withColumn(output_col, F.sqrt(variance))
        .filter(blocks.is_own)
        .select(*df.columns, output_col)
    )


def _decay_rate(alpha: float) -> float:
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie strictly between 0 and 1, not {alpha}")
    return -math.log1p(-alpha)


class _DecayBlocks:
    """Splits the clock into blocks short enough that exponentially growing weights fit in a double."""

    def __init__(self, clock: Clock, series: Series, fastest: float, slowest: float):
        length = int(_LOG_WEIGHT_RANGE / fastest)
        max_offset = math.ceil(_LOG_UNDERFLOW / slowest / length)
        source_block = floor_divide(clock.tick, length)
        window = Window.partitionBy(*series.keys, "_block").orderBy(clock.tick)

        self._targets = F.sequence(
            source_block,
            F.least(source_block + max_offset, floor_divide(clock.last, length)),
        )
        self._from_centre = F.col(clock.tick) - F.col("_block") * length - length // 2
        self.is_own = F.col("_block") == source_block
        self.through_now = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        self.before_now = window.rowsBetween(Window.unboundedPreceding, -1)

    def replay(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_block", F.explode(self._targets))

    def weight(self, column: str, rate: float) -> Column:
        return F.when(F.isnotnull(column), F.exp(self._from_centre * rate))
