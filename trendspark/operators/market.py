"""A feed with its trading calendar, for jobs that reuse the calendar or process a subset of assets."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame

from trendspark.operators import panel
from trendspark.operators.calendar import (
    count_trading_dates,
    trading_calendar,
    with_calendar_clock,
)
from trendspark.operators.series import CALENDAR_CLOCK
from trendspark.operators.signals import (
    TrendRule,
    signal_table,
    with_sigma,
    with_signals,
)
from trendspark.operators.strategy import Variant, apply_trend_strategy
from trendspark.sources.scratch import materialize

OBSERVATION_COLUMNS = [*panel.DAY_KEY, "ret", CALENDAR_CLOCK.tick, CALENDAR_CLOCK.last]

AssetFilter = Callable[[DataFrame, DataFrame], DataFrame]
AssetSelector = Callable[[DataFrame, AssetFilter], DataFrame]
"""Filters rows to a subset of assets. Receives the ``AssetFilter`` suited to matching these rows to an asset table."""


def every_asset(rows: DataFrame, _: AssetFilter) -> DataFrame:
    """Select all assets by returning ``rows`` unchanged."""
    return rows


class Market:
    """The raw ``feed`` and the datasets derived from it, on a calendar shared by all its assets."""

    def __init__(self, feed: DataFrame):
        self.feed = feed

    @cached_property
    def calendar(self) -> DataFrame:
        """The trading calendar, derived from the full feed and materialized on first access."""
        return materialize(trading_calendar(self.feed), "calendar")

    @cached_property
    def layout(self) -> panel.FeedLayout:
        """The feed's partition layout, computed on first access."""
        return panel.FeedLayout.of(self.feed)

    @property
    def dates(self) -> DataFrame:
        """The trading dates."""
        return self.calendar.select("trade_date")

    @property
    def n_days(self) -> Column:
        """The number of trading dates."""
        return count_trading_dates(self.calendar)

    def returns(self) -> DataFrame:
        """Return all observations, for jobs that don't need the calendar."""
        return panel.histories(self.feed, self.layout)

    def observations(self, assets: DataFrame | None = None) -> DataFrame:
        """Return observations with the calendar clock, optionally filtered to ``assets``."""
        return self.on_calendar(
            self.feed if assets is None else panel.feed_of(self.feed, assets)
        )

    def on_calendar(self, records: DataFrame) -> DataFrame:
        """Build observations from the feed records of a subset of assets, using the full calendar's clock."""
        return with_calendar_clock(panel.histories(records, self.layout), self.calendar)

    def volatilities(self, assets: DataFrame, span: int) -> DataFrame:
        """Return the observations for ``assets`` with their ``sigma``."""
        return with_sigma(self.observations(assets), span=span)

    def signal_table(self, rule: TrendRule) -> DataFrame:
        """Compute the price, trend and position for every observation."""
        return signal_table(self.returns(), rule)

    def signals(
        self, rule: TrendRule, select_assets: AssetSelector = every_asset
    ) -> DataFrame:
        """Return the selected assets' observations with the rule's ``price``, ``trend`` and ``position``."""
        observations = self.on_calendar(select_assets(self.feed, panel.feed_of))
        return with_signals(observations, rule).select(
            *OBSERVATION_COLUMNS, "price", "trend", "position"
        )

    def exposures(self, variants: Sequence[Variant], rule: TrendRule) -> DataFrame:
        """Return all assets' signals with their ``sigma`` and each variant's exposure."""
        return apply_trend_strategy(self.observations(), variants, rule)

    def undated(self) -> DataFrame:
        """Return records with a null ``trade_date``, for quarantine."""
        return panel.undated(self.feed)
