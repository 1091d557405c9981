"""Tables derived from the return panel and updated incrementally from the streaming feed.

The cost of a micro-batch scales with its size. In-order records update a small per-asset state without reading
history. A late-arriving record, correction or withdrawal invalidates all later results for its asset, so only that
asset is replayed from its stored records. Each job organises these records to match its read pattern: by bucket,
and then by date or by asset.
"""

import datetime
from abc import abstractmethod
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.functions.dates import business_month_end
from trendspark.functions.text import isin_strings
from trendspark.functions.trading import position_size
from trendspark.jobs.running import write_tables
from trendspark.models.kernels.running_signals import SignalTracker
from trendspark.models.signal_states import advance_states
from trendspark.operators import panel, signals, statistics, strategy
from trendspark.operators.calendar import get_trading_dates
from trendspark.operators.exponential import alpha_from_centre_of_mass, alpha_from_span
from trendspark.operators.partitioning import hash_bucket
from trendspark.operators.performance import with_drawdown
from trendspark.operators.signals import STANDARD_RULE, TrendRule
from trendspark.operators.strategy import LAGGED, PORTFOLIO_SERIES, PortfolioSpec
from trendspark.sources.batches import BUCKET_COLUMN, DELETED_COLUMN, BatchTable
from trendspark.sources.outputs import ensure_settings_unchanged
from trendspark.sources.tables import DAILY_RETURNS
from trendspark.streaming.job import StreamJob

BUCKETS = 8
# Maximum number of late assets in the scan's IN filter, which skips all other assets.
# Above this limit, their buckets are scanned and semi-joined instead.
MOST_NAMED_ASSETS = 50_000

_ASSET_KEYS = ["asset", BUCKET_COLUMN]

RECORDS = BatchTable(
    "panel",
    keys=(*_ASSET_KEYS, "trade_date"),
    version="record_id",
    schema="asset string, trade_date date, record_id bigint, ret double, bucket int",
    period="trade_date",
)
RECORDS_BY_ASSET = replace(RECORDS, period=None, clustered_by="asset")
# ``seen_through`` is an asset's latest date with any record, and ``recent`` holds its last two observations.
STATES = BatchTable(
    "states",
    keys=tuple(_ASSET_KEYS),
    schema="asset string, first_date date, seen_through date, n_obs bigint, state binary, "
    "recent array<struct<trade_date: date, ret: double, price: double, sigma: double, trend: double>>, bucket int",
)


class PanelView(StreamJob):
    """Base job for a table derived from the stored panel. ``buckets`` cannot change after the first run."""

    source = DAILY_RETURNS
    records = RECORDS

    def __init__(self, spark: SparkSession, output: str, buckets: int = BUCKETS):
        super().__init__(spark, output)
        ensure_settings_unchanged(spark, self.store.root, buckets)
        self._bucket = hash_bucket(["asset"], buckets)

    def write_batch(self, batch_df: DataFrame, batch: int) -> None:
        panel_df = panel.build_current_panel(batch_df).withColumn(
            BUCKET_COLUMN, self._bucket
        )
        self.restate(self.store.write(self.records, batch, panel_df), batch)

    @abstractmethod
    def restate(self, incoming_df: DataFrame, batch: int) -> None:
        """Recompute and write the rows affected by ``incoming_df``."""

    def history(self, batch: int, buckets: list[int]) -> DataFrame:
        """Read the current version of each record in ``buckets``, including the in-progress batch."""
        return self.store.read(self.records, including=batch).filter(
            F.col(BUCKET_COLUMN).isin(buckets)
        )


class MonthlyReturns(PanelView):
    """Maintain each asset's business-month returns."""

    result_table = BatchTable("monthly_returns", keys=("asset", "month_end"))

    def restate(self, incoming_df: DataFrame, batch: int) -> None:
        month_end = business_month_end("trade_date")
        months_df = incoming_df.select("asset", month_end.alias("month_end")).distinct()
        min_date, buckets = incoming_df.agg(
            F.min("trade_date"), F.collect_set(BUCKET_COLUMN)
        ).first()
        # A business month can begin with the last weekend of the previous month.
        start_date = F.date_sub(F.trunc(F.lit(min_date), "month"), 2)
        recent_df = self.history(batch, buckets).filter(
            F.col("trade_date") >= start_date
        )
        affected_df = recent_df.withColumn("month_end", month_end).join(
            months_df, months_df.columns, "left_semi"
        )
        restated_df = statistics.monthly_returns(affected_df).withColumn(
            DELETED_COLUMN, F.col("n_obs") == 0
        )
        self.store.write(self.result_table, batch, restated_df)


class AssetStateView(PanelView):
    """Base job that maintains per-asset state. By default, its table describes each asset's latest observation."""

    result_table = STATES
    records = RECORDS_BY_ASSET

    @abstractmethod
    def tracker(self) -> SignalTracker:
        """Return the signal tracker that defines the per-asset state."""

    def restate(self, incoming_df: DataFrame, batch: int) -> None:
        restarts_df = incoming_df.select(*_ASSET_KEYS, "trade_date")
        self.store.write(
            STATES,
            batch,
            _states(self.advance(incoming_df, restarts_df, batch, self.tracker())),
        )

    def latest(self) -> DataFrame:
        """Return each observed asset's latest observation, ``n_obs`` and previous observation (``before``)."""
        observed_df = self.store.read(STATES).filter(F.col("n_obs") > 0)
        recent_cols = {
            "last": F.element_at("recent", -1),
            "before": F.try_element_at("recent", F.lit(-2)),
        }
        return observed_df.withColumns(recent_cols).select(
            "asset", "n_obs", "last.*", "before"
        )

    def advance(
        self,
        incoming_df: DataFrame,
        restarts_df: DataFrame,
        batch: int,
        tracker: SignalTracker,
    ) -> DataFrame:
        """Update the state of each asset in ``restarts_df``, starting from its earliest date there.

        Return the new states with a ``days`` array: any carried-over ``recent`` observations, followed by the
        new or replayed ones.
        """
        min_restart_df = restarts_df.groupBy(*_ASSET_KEYS).agg(
            F.min("trade_date").alias("restart")
        )
        states_df = self.store.spark.createDataFrame([], STATES.schema)
        records_df = incoming_df
        if self.store.next_batch():
            states_df = self.store.read(STATES).filter(
                F.col(BUCKET_COLUMN).isin(_collect_buckets(restarts_df))
            )
            late_df = (
                min_restart_df.join(states_df, _ASSET_KEYS)
                .filter(F.col("restart") <= F.col("seen_through"))
                .select(*_ASSET_KEYS)
            )
            late_assets, buckets = (
                late_df.limit(MOST_NAMED_ASSETS + 1).toArrow().to_pydict().values()
            )
            if len(late_assets) > MOST_NAMED_ASSETS:
                states_df = states_df.join(late_df, _ASSET_KEYS, "left_anti")
                replay_df = self.history(batch, _collect_buckets(late_df)).join(
                    late_df, _ASSET_KEYS, "left_semi"
                )
                records_df = incoming_df.join(
                    late_df, _ASSET_KEYS, "left_anti"
                ).unionByName(replay_df)
            elif late_assets:
                is_late = isin_strings("asset", late_assets)
                replay_df = self.history(batch, sorted(set(buckets))).filter(is_late)
                states_df = states_df.filter(~is_late)
                records_df = incoming_df.filter(~is_late).unionByName(replay_df)

        is_observed = F.isnotnull("ret")
        updates_df = records_df.groupBy(*_ASSET_KEYS).agg(
            F.min("trade_date").alias("from_date"),
            F.max("trade_date").alias("seen_through"),
            F.sort_array(
                F.collect_list(F.when(is_observed, F.struct("trade_date", "ret")))
            ).alias("days"),
            F.collect_list(F.when(~is_observed, F.col("trade_date"))).alias(
                "withdrawn"
            ),
        )
        joined_df = updates_df.join(min_restart_df, _ASSET_KEYS).join(
            states_df.drop("seen_through"), _ASSET_KEYS, "left"
        )
        return advance_states(joined_df, tracker).withColumns(
            {
                "first_date": F.least("first_date", "from_date"),
                "n_obs": F.coalesce("n_obs", F.lit(0)) + F.size("days"),
                "days": F.concat(F.coalesce("recent", F.array()), "days"),
            }
        )


class LatestVolatility(AssetStateView):
    """Maintain each asset's latest price index and ex-ante volatility."""

    def tracker(self) -> SignalTracker:
        return SignalTracker(
            1 - alpha_from_centre_of_mass(signals.EX_ANTE_CENTRE_OF_MASS)
        )

    def result(self) -> DataFrame:
        vol = F.col("sigma") * signals.WEEKDAYS_PER_YEAR**0.5
        return self.latest().select(*panel.DAY_KEY, "n_obs", "price", vol.alias("vol"))


class TrendStateView(AssetStateView):
    """Base job that applies a trend rule. ``rule`` cannot change after the first run."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        buckets: int = BUCKETS,
        rule: TrendRule = STANDARD_RULE,
    ):
        super().__init__(spark, output, buckets)
        ensure_settings_unchanged(spark, output, rule)
        self._rule = rule

    def tracker(self, calendar: np.ndarray | None = None) -> SignalTracker:
        rule = self._rule
        return SignalTracker(
            1 - alpha_from_span(rule.span),
            rule.speeds,
            rule.price_window,
            rule.signal_window,
            calendar,
        )


class LatestPositions(TrendStateView):
    """Maintain each asset's latest trend score and position."""

    def result(self) -> DataFrame:
        positions = position_size("trend").alias("position"), position_size(
            "before.trend"
        ).alias("previous_position")
        return self.latest().select(*panel.DAY_KEY, "trend", *positions)


class PortfolioReturns(TrendStateView):
    """Maintain the tradable portfolio's daily return and drawdown, restating history as needed.

    Each asset's strategy returns are stored by date, so that a daily mean can be re-aggregated without
    recomputing unchanged assets.
    """

    result_table = BatchTable("portfolio", keys=("trade_date",))
    asset_table = BatchTable(
        "asset_returns",
        keys=(*_ASSET_KEYS, "trade_date"),
        schema="asset string, trade_date date, strat_ret double, bucket int",
        period="trade_date",
    )

    def restate(self, incoming_df: DataFrame, batch: int) -> None:
        dates_df = get_trading_dates(incoming_df)
        restarts_df = incoming_df.select(*_ASSET_KEYS, "trade_date")
        stored_df = self.result() if self.store.next_batch() else None
        incoming_dates = _collect_dates(dates_df)
        stored_dates = set() if stored_df is None else _collect_dates(stored_df)
        max_stored_date = max(stored_dates, default=datetime.date.min)
        if backfilled_dates := [
            date for date in incoming_dates - stored_dates if date < max_stored_date
        ]:
            restarts_df = restarts_df.unionByName(
                self._aged_by(min(backfilled_dates), max(backfilled_dates))
            )
        calendar = np.array(
            sorted(incoming_dates | stored_dates), "datetime64[D]"
        ).astype(np.int64)
        updated_df = self.advance(
            incoming_df, restarts_df, batch, self.tracker(calendar)
        ).persist()
        write_tables(
            self.store,
            batch,
            {
                STATES: _states(updated_df),
                self.asset_table: _compute_strategy_returns(updated_df),
            },
        )
        updated_df.unpersist()

        is_restated = F.col("trade_date") >= F.lit(min(incoming_dates, default=None))
        returns_df = self.store.read(self.asset_table, including=batch).filter(
            is_restated
        )
        daily_df = strategy.equal_weight_returns(
            returns_df, [PortfolioSpec({}, F.col("strat_ret"))]
        )
        if stored_df is not None:
            daily_df = daily_df.unionByName(
                stored_df.filter(~is_restated).select(*daily_df.columns)
            )
        curve_df = with_drawdown(
            daily_df.withColumn("variant", F.lit(LAGGED.name)),
            "port_ret",
            PORTFOLIO_SERIES,
        ).filter(is_restated)
        cum_ret = (F.col("wealth") - 1).alias("cum_ret")
        self.store.write(
            self.result_table,
            batch,
            curve_df.select(*daily_df.columns, cum_ret, "drawdown"),
        )

    def _aged_by(self, first: datetime.date, last: datetime.date) -> DataFrame:
        """Return restart rows for assets whose history may span backfilled dates, which decay their weights."""
        overlapping_df = self.store.read(STATES).filter(
            (F.col("seen_through") > first) & (F.col("first_date") < last)
        )
        return overlapping_df.select(*_ASSET_KEYS, F.lit(first).alias("trade_date"))


def _collect_buckets(df: DataFrame) -> list[int]:
    return df.agg(F.collect_set(BUCKET_COLUMN)).first()[0]


def _collect_dates(days: DataFrame) -> set[datetime.date]:
    """Collect trade dates to the driver. Expects one row per date, so the calendar bounds the result size."""
    return set(days.select("trade_date").toArrow()["trade_date"].to_pylist())


def _states(updated_df: DataFrame) -> DataFrame:
    recent = F.slice("days", F.greatest(F.size("days") - 1, F.lit(1)), 2).alias(
        "recent"
    )
    return updated_df.select(
        *_ASSET_KEYS, "first_date", "seen_through", "n_obs", "state", recent
    )


def _compute_strategy_returns(updated_df: DataFrame) -> DataFrame:
    """Compute strategy returns from each asset's restart date onwards.

    Every record gets a row so that no date is dropped; ``strat_ret`` is null where there is no strategy return.
    """

    def build_entry(date: Column, strat_ret: Column) -> Column:
        return F.struct(
            date.alias("trade_date"), strat_ret.cast("double").alias("strat_ret")
        )

    def build_return_entry(day: Column, index: Column) -> Column:
        prev_day = F.get("days", index - 1)
        return build_entry(
            day["trade_date"],
            LAGGED.size(position_size(prev_day["trend"]), prev_day["sigma"])
            * day["ret"],
        )

    entries = F.concat(
        F.transform("days", build_return_entry),
        F.transform("withdrawn", lambda date: build_entry(date, F.lit(None))),
    )
    returns_df = updated_df.select(*_ASSET_KEYS, "restart", F.inline(entries))
    return returns_df.filter(F.col("trade_date") >= F.col("restart")).drop("restart")
