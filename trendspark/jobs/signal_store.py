"""Precomputed returns, signals and trading calendar, shared by downstream studies.

The store is bucketed by asset and sorted by date, so jobs that read it skip feed deduplication and signal computation,
and their window functions need no shuffle. Jobs that call :func:`open_market` accept a store in place of a feed.

Stores are immutable, which keeps studies reproducible. Each delivery creates a new store from the previous one.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendspark.jobs.running import run_concurrently
from trendspark.operators import panel, strategy
from trendspark.operators.calendar import trading_calendar, with_calendar_clock
from trendspark.operators.market import (
    OBSERVATION_COLUMNS,
    AssetSelector,
    Market,
    every_asset,
)
from trendspark.operators.partitioning import get_shuffle_partitions
from trendspark.operators.restating import restate_signals
from trendspark.operators.signals import (
    SIGNAL_COLUMNS,
    STANDARD_RULE,
    TrendRule,
    with_sigma,
    with_signals,
)
from trendspark.operators.strategy import Variant
from trendspark.sources import filesystem
from trendspark.sources.bucketed import BucketedTable
from trendspark.sources.filesystem import join_path
from trendspark.sources.outputs import InputsChangedError, Outputs
from trendspark.sources.scratch import materialize
from trendspark.sources.tables import DAILY_RETURNS

SIGNAL_SCHEMA = (
    "asset string, trade_date date, ret double, cal_idx int, cal_last int, price double, trend double, "
    "position double, sigma double, record_id bigint"
)

_METADATA_NAME = "_signal_store"
_TABLES = ("calendar", "quarantine", "signals", "withdrawals")


class IncompleteStoreError(RuntimeError):
    """Raised when a signal store is missing or only partially written."""


class SignalStore(Market):
    """A market backed by precomputed signals. It never reads the source feed."""

    def __init__(self, spark: SparkSession, root: str):
        self._outputs = Outputs(spark, root)
        if not (is_store(spark, root) and all(map(self._outputs.is_complete, _TABLES))):
            raise IncompleteStoreError(
                f"{root} holds no complete signal store; run the job that stores the signals"
            )
        metadata = json.loads(
            filesystem.read_text(spark, join_path(root, _METADATA_NAME))
        )
        self.buckets = metadata.pop("buckets")
        self._records = _signal_table(root, self.buckets).read(spark)
        self.rows = self._records.drop("record_id")
        self.rule = TrendRule(
            **metadata | {"speeds": tuple(map(tuple, metadata["speeds"]))}
        )
        self.calendar = self._outputs.read("calendar")

    def returns(self) -> DataFrame:
        return self.rows.select(*panel.DAY_KEY, "ret")

    def observations(self, assets: DataFrame | None = None) -> DataFrame:
        observations_df = self.rows.select(*OBSERVATION_COLUMNS)
        return (
            observations_df
            if assets is None
            else panel.of_assets(observations_df, assets)
        )

    def volatilities(self, assets: DataFrame, span: int) -> DataFrame:
        return (
            panel.of_assets(self.rows, assets)
            if span == self.rule.span
            else super().volatilities(assets, span)
        )

    def signal_table(self, rule: TrendRule) -> DataFrame:
        return self.signals(rule).select(*SIGNAL_COLUMNS)

    def signals(
        self, rule: TrendRule, asset_selector: AssetSelector = every_asset
    ) -> DataFrame:
        if rule != self.rule:
            raise InputsChangedError(
                f"{self._outputs.root} holds the signals of {self.rule}; store those of {rule} apart"
            )
        return asset_selector(self.rows, panel.of_assets)

    def exposures(self, variants: Sequence[Variant], rule: TrendRule) -> DataFrame:
        return strategy.with_exposures(self.signals(rule), variants)

    def undated(self) -> DataFrame:
        return self._outputs.read("quarantine")

    def withdrawals(self) -> DataFrame:
        """Return each day's latest tombstone (a record with no return), kept to suppress late-arriving older records."""
        return self._outputs.read("withdrawals")

    def after(self, delivery: DataFrame, calendar: DataFrame) -> DataFrame:
        """Return the stored rows merged with a delivery, without shuffling them. ``calendar`` must cover both."""
        withdrawals_df = self.withdrawals()
        updates_df = panel.build_current_panel(
            delivery.select(*withdrawals_df.columns).union(withdrawals_df)
        )
        return restate_signals(
            self._records,
            updates_df.repartition(self.buckets, "asset"),
            calendar,
            self.rule,
        )


def store_signals(
    spark: SparkSession,
    returns: str,
    output: str,
    rule: TrendRule = STANDARD_RULE,
    buckets: int | None = None,
) -> DataFrame:
    """Write the calendar and each observation's return, price, trend, position and volatility for downstream jobs.

    Downstream jobs run one task per bucket. ``buckets`` defaults to the number of shuffle partitions, or more if the
    feed's size requires it. A rerun on the same feed writes only the missing outputs. A different feed or rule needs
    a separate output directory.
    """
    market = Market(DAILY_RETURNS.read(spark, returns))
    outputs = Outputs.resume(spark, output, [returns], (rule, buckets))

    def write_signals(_: str) -> None:
        table = _write_store_metadata(
            outputs,
            rule,
            buckets or max(get_shuffle_partitions(market.feed), market.layout.n_tasks),
        )
        records_df = panel.drop_missing(panel.build_current_panel(market.feed), ["ret"])
        # A single shuffle serves both the window functions and the bucketed write.
        observations_df = with_calendar_clock(records_df, market.calendar).repartition(
            table.buckets, "asset"
        )
        signals_df = with_sigma(with_signals(observations_df, rule), span=rule.span)
        table.write(signals_df.select(*StructType.fromDDL(SIGNAL_SCHEMA).names))

    def write_incomplete_records() -> None:
        if not (
            outputs.is_complete("quarantine") and outputs.is_complete("withdrawals")
        ):
            incomplete_df = materialize(panel.incomplete(market.feed), "incomplete")
            outputs.once("quarantine", Market(incomplete_df).undated)
            outputs.once("withdrawals", lambda: panel.withdrawals(incomplete_df))

    run_concurrently(
        spark,
        lambda: outputs.save_once("signals", write_signals),
        write_incomplete_records,
    )
    outputs.once("calendar", lambda: market.calendar)
    return SignalStore(spark, output).rows


def update_signals(
    spark: SparkSession, store: str, delivery: str, output: str
) -> DataFrame:
    """Build a new signal store from an existing one and an incremental delivery, without rereading the original feed.

    The delivery may contain new dates and assets, corrections, withdrawals, and late-arriving or duplicate records.
    The result matches a full rebuild with the same rule and bucket count. Each asset is recomputed only from its
    earliest changed date. The existing store is not modified, and a restart writes only the missing outputs.
    """
    base_store = SignalStore(spark, store)
    delivery_df = DAILY_RETURNS.read(spark, delivery)
    outputs = Outputs.resume(spark, output, [store, delivery])
    withdrawals_df = base_store.withdrawals()

    def write_signals(_: str) -> None:
        calendar = outputs.once(
            "calendar",
            lambda: trading_calendar(
                base_store.dates.union(delivery_df.select("trade_date"))
            ),
        )
        _write_store_metadata(outputs, base_store.rule, base_store.buckets).write(
            base_store.after(delivery_df, calendar)
        )

    run_concurrently(
        spark,
        lambda: outputs.save_once("signals", write_signals),
        outputs.step(
            "quarantine",
            lambda: base_store.undated().unionByName(panel.undated(delivery_df)),
        ),
        outputs.step(
            "withdrawals",
            lambda: panel.withdrawals(
                withdrawals_df.union(delivery_df.select(*withdrawals_df.columns))
            ),
        ),
    )
    return SignalStore(spark, output).rows


def is_store(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a signal store, complete or not."""
    return filesystem.exists(spark, join_path(path, _METADATA_NAME))


def open_market(spark: SparkSession, returns: str) -> Market:
    """Open the ``returns`` path as a signal store if it is one, otherwise as a feed. Raise on an incomplete store."""
    return (
        SignalStore(spark, returns)
        if is_store(spark, returns)
        else Market(DAILY_RETURNS.read(spark, returns))
    )


def _write_store_metadata(
    outputs: Outputs, rule: TrendRule, buckets: int
) -> BucketedTable:
    """Write the metadata needed to reopen the store, and return the target table for its signals."""
    metadata_json = json.dumps(asdict(rule) | {"buckets": buckets})
    filesystem.write_text(outputs.spark, outputs.path(_METADATA_NAME), metadata_json)
    return _signal_table(outputs.root, buckets)


def _signal_table(root: str, buckets: int) -> BucketedTable:
    return BucketedTable(
        join_path(root, "signals"), SIGNAL_SCHEMA, "asset", "trade_date", buckets
    )
