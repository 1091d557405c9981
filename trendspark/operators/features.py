"""Features (volatility-scaled returns) and labels (trend direction) for the direction classifiers."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions.trading import DOWN, direction
from trendspark.operators.panel import DAY_KEY
from trendspark.operators.reshape import stack, drop_nulls_without_pushdown
from trendspark.operators.rolling import rolling_std, rolling_sum, with_rolling_moments
from trendspark.operators.series import (
    ASSET_SERIES,
    CALENDAR_CLOCK,
    OBSERVATION_CLOCK,
    Clock,
    with_row_clock,
)
from trendspark.operators.signals import STANDARD_RULE, TrendRule, with_signals

# Trading days in a day, a month, a quarter, half a year and a year.
HORIZONS = (1, 21, 63, 126, 252)
FEATURES = [f"nr_{horizon}" for horizon in HORIZONS]


def trailing_sums(observations: DataFrame) -> DataFrame:
    """Compute ``sum_<days>``, the uncompounded return over each multi-day horizon, on the calendar clock."""
    widths = HORIZONS[1:]
    return with_rolling_moments(observations, ["ret"], widths, CALENDAR_CLOCK).select(
        *DAY_KEY, *(rolling_sum("ret", width).alias(f"sum_{width}") for width in widths)
    )


def trailing_volatilities(observations: DataFrame) -> DataFrame:
    """Compute ``vol_<days>``, the return volatility over each horizon, on the calendar clock."""
    return _with_horizon_moments(observations, CALENDAR_CLOCK).select(
        *DAY_KEY,
        *(
            _horizon_volatility(horizon).alias(f"vol_{_width(horizon)}")
            for horizon in HORIZONS
        ),
    )


def with_normalized_returns(df: DataFrame, clock: Clock = CALENDAR_CLOCK) -> DataFrame:
    """Add the ``FEATURES`` columns: each horizon's return divided by its volatility.

    A feature is null if its window has a gap or the returns in it are constant.
    """
    features = {}
    for name, horizon in zip(FEATURES, HORIZONS):
        horizon_return = F.col("ret") if horizon == 1 else rolling_sum("ret", horizon)
        features[name] = F.try_divide(horizon_return, _horizon_volatility(horizon))
    return (
        _with_horizon_moments(df, clock)
        .withColumns(features)
        .select(*df.columns, *FEATURES)
    )


def normalized_returns_by_clock(observations: DataFrame) -> DataFrame:
    """Return two feature rows per observation: one on the calendar clock and one on the observation clock.

    A calendar window without gaps contains the same returns as the observation window, so the
    calendar features are the observation features set to null wherever the window spans a gap.
    """
    tick = F.col(CALENDAR_CLOCK.tick)
    contiguous_flags = {
        f"{name}_unbroken": tick - F.lag(tick, width - 1).over(ASSET_SERIES.ordered)
        == width - 1
        for name, width in zip(FEATURES, map(_width, HORIZONS))
    }
    flagged = with_row_clock(observations).withColumns(contiguous_flags)
    cases = [
        {"clock": "calendar"}
        | {name: F.when(F.col(f"{name}_unbroken"), F.col(name)) for name in FEATURES},
        {"clock": "observation"} | {name: F.col(name) for name in FEATURES},
    ]
    stacked = stack(with_normalized_returns(flagged, OBSERVATION_CLOCK), DAY_KEY, cases)
    return stacked.select("clock", *DAY_KEY, *FEATURES)


def with_trend_labels(signals: DataFrame) -> DataFrame:
    """Add labels for the direction of each day's trend.

    ``label`` defaults to down when the trend is missing, whereas ``known_label`` stays null.
    ``next_label`` is the next observation's ``known_label``.
    """
    known_label = direction("trend")
    return signals.withColumns(
        {
            "label": F.coalesce(known_label, F.lit(DOWN)),
            "known_label": known_label,
            "next_label": F.lead(known_label).over(ASSET_SERIES.ordered),
        }
    )


def with_label(observations: DataFrame, rule: TrendRule = STANDARD_RULE) -> DataFrame:
    """Add the same-day ``label`` and a ``has_trend`` flag that is true when the trend is not null."""
    return _with_label_columns(with_signals(observations, rule)).select(
        *observations.columns, "label", "has_trend"
    )


def get_feature_days(observations: DataFrame) -> DataFrame:
    """Return the observations that :func:`build_feature_rows` keeps, without computing any features.

    All five windows are full if the longest is, and all have nonzero variance if the shortest does.
    """
    tick = F.col(CALENDAR_CLOCK.tick)
    max_lag = max(HORIZONS) - 1
    is_full = tick - F.lag(tick, max_lag).over(ASSET_SERIES.ordered) == max_lag
    has_variance = F.col("ret") != F.lag("ret").over(ASSET_SERIES.ordered)
    return (
        observations.withColumn("_complete", is_full & has_variance)
        .filter("_complete")
        .drop("_complete")
    )


def build_feature_rows(observations: DataFrame) -> DataFrame:
    """Add the five features on the calendar clock and drop observations where any is null."""
    return drop_nulls_without_pushdown(with_normalized_returns(observations), FEATURES)


def feature_table(
    observations: DataFrame, rule: TrendRule = STANDARD_RULE
) -> DataFrame:
    """Build the feature rows with their labels."""
    return build_labelled_features(
        with_signals(observations, rule).select(*observations.columns, "trend")
    )


def build_labelled_features(signals: DataFrame) -> DataFrame:
    """Build the :func:`feature_table` from observations that already have a ``trend`` column."""
    return build_feature_rows(_with_label_columns(signals)).select(
        *DAY_KEY, "ret", *FEATURES, "label", "has_trend"
    )


def _with_label_columns(signals: DataFrame) -> DataFrame:
    return with_trend_labels(signals).withColumn("has_trend", F.isnotnull("trend"))


def _width(horizon: int) -> int:
    """Return the window width for a horizon: at least 2, since a standard deviation needs two returns."""
    return max(horizon, 2)


def _with_horizon_moments(df: DataFrame, clock: Clock) -> DataFrame:
    return with_rolling_moments(
        df, ["ret"], [_width(horizon) for horizon in HORIZONS], clock
    )


def _horizon_volatility(horizon: int) -> Column:
    return rolling_std("ret", _width(horizon)) * math.sqrt(horizon)
