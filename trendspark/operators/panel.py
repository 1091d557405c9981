"""Deduplicate the raw feed into a panel with one return per asset and day.

The feed contains duplicates, corrections and withdrawals; the highest ``record_id`` per asset and
day is the current record. An *observation* is a day whose current record has a finite return.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions.numeric import finite_or_null, is_finite
from trendspark.operators.calendar import trading_calendar, with_calendar_clock
from trendspark.operators.partitioning import (
    repartition_by_series,
    salted_join,
    estimate_series_partitions,
)

DAY_KEY = ["asset", "trade_date"]

# Maximum absolute difference at which returns from two sources are considered equal.
MATCH_TOLERANCE = 1e-9

# About two centuries of trading days, so only an asset with many updates per day exceeds this record count.
_HOT_RECORDS = 50_000


class FeedLayout(NamedTuple):
    """The task count for per-asset windows over a feed, and its skewed ``hot_assets`` (at most a few per task)."""

    n_tasks: int
    hot_assets: list[str]

    @classmethod
    def of(cls, feed: DataFrame) -> "FeedLayout":
        """Compute the layout by eagerly counting records per asset. The feed should be a materialized table."""
        n_records = F.col("count")
        capped_total = F.sum(F.least(n_records, F.lit(_HOT_RECORDS)))
        hot_keys = F.collect_list(F.when(n_records > _HOT_RECORDS, F.col("asset")))
        n_rows, hot_assets = (
            filter_dated_records(feed)
            .groupBy("asset")
            .count()
            .agg(capped_total, hot_keys)
            .first()
        )
        return cls(
            estimate_series_partitions(feed.sparkSession, n_rows or 0), hot_assets
        )

    def deal(self, feed: DataFrame) -> DataFrame:
        """Partition the feed's dated records, or a subset, by asset. Deduplication and windows share this shuffle.

        Hot assets are first deduplicated to one record per day to avoid partition skew.
        """
        records = filter_dated_records(feed).select(*DAY_KEY, "record_id", "ret")
        if self.hot_assets and self.n_tasks > 1:
            is_hot = F.col("asset").isin(self.hot_assets)
            records = records.filter(~is_hot.eqNullSafe(True)).unionByName(
                get_latest_records(records.filter(is_hot))
            )
        return repartition_by_series(records, ["asset"], self.n_tasks)


def undated(feed: DataFrame) -> DataFrame:
    """Return records with a null ``trade_date``, for quarantine."""
    return feed.filter(F.isnull("trade_date"))


def filter_dated_records(feed: DataFrame) -> DataFrame:
    """Return records with a non-null ``trade_date``."""
    return feed.filter(F.isnotnull("trade_date"))


def incomplete(feed: DataFrame) -> DataFrame:
    """Return records missing a date or a finite return, the only ones :func:`undated` and :func:`withdrawals` need."""
    return feed.filter(F.isnull("trade_date") | F.isnull(finite_or_null("ret")))


def drop_missing(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows that have a finite value in all the given columns."""
    for name in columns:
        rows = rows.filter(is_finite(name))
    return rows


def get_latest_records(feed: DataFrame) -> DataFrame:
    """Return the latest record per asset and date, with a null ``ret`` if it is a withdrawal.

    This uses an aggregation rather than a window so that partial aggregation reduces a
    frequently updated asset to one row per day before the shuffle.
    """
    return feed.groupBy(*DAY_KEY).agg(
        F.max("record_id").alias("record_id"), _latest_return()
    )


def build_current_panel(feed: DataFrame) -> DataFrame:
    """Return the current record for every asset and trading day in the feed."""
    return get_latest_records(filter_dated_records(feed))


def withdrawals(feed: DataFrame) -> DataFrame:
    """Return the latest withdrawal per asset and day, even if superseded. Older records must not overwrite it."""
    return build_current_panel(feed.filter(F.isnull(finite_or_null("ret"))))


def observations(feed: DataFrame) -> DataFrame:
    """Return ``asset``, ``trade_date`` and ``ret`` for current records with a finite return."""
    return filter_observations(build_current_panel(feed))


def histories(feed: DataFrame, layout: FeedLayout | None = None) -> DataFrame:
    """Return the :func:`observations` partitioned by asset, with partition sizes bounded for window functions.

    For a subset of a feed, pass the full feed's ``layout`` to avoid counting records again.
    """
    return observations((layout or FeedLayout.of(feed)).deal(feed))


def filter_observations(panel: DataFrame) -> DataFrame:
    """Return the observations from a panel that already has one row per asset and day."""
    return drop_missing(panel, ["ret"]).select(*DAY_KEY, "ret")


def observations_on_calendar(feed: DataFrame) -> DataFrame:
    """Return the observations with a calendar clock derived from the same feed."""
    return with_calendar_clock(histories(feed), trading_calendar(feed))


def of_assets(rows: DataFrame, assets: DataFrame) -> DataFrame:
    """Keep rows whose asset appears in ``assets``, which may contain duplicates."""
    return rows.join(assets.select("asset").distinct(), "asset", "left_semi")


def feed_of(feed: DataFrame, assets: DataFrame) -> DataFrame:
    """Filter the raw feed like :func:`of_assets`, salting the join by date to spread hot assets across tasks."""
    filtered = salted_join(
        feed, assets.select("asset").distinct(), ["asset"], ["trade_date"], "left_semi"
    )
    return filtered.select(*feed.columns)


def profile_feed(feed: DataFrame) -> DataFrame:
    """Profile each asset: row, record, day and observation counts, plus the observed date range and its gaps."""
    records = feed.groupBy(*DAY_KEY, "record_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.any_value("ret").alias("ret")
    )
    daily_stats = records.groupBy(*DAY_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_records"),
        _latest_return(),
    )
    daily_stats = daily_stats.join(
        F.broadcast(trading_calendar(feed)), "trade_date", "left"
    )
    obs_date = F.when(F.isnotnull("ret"), F.col("trade_date"))
    obs_tick = F.when(F.isnotnull("ret"), F.col("cal_idx"))
    return daily_stats.groupBy("asset").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_records").alias("n_records"),
        F.sum(F.when(F.isnull("trade_date"), F.col("n_records")).otherwise(0)).alias(
            "n_undated"
        ),
        F.count("trade_date").alias("n_days"),
        F.count(obs_date).alias("n_obs"),
        F.min(obs_date).alias("start_date"),
        F.max(obs_date).alias("end_date"),
        F.coalesce(
            F.max(obs_tick) - F.min(obs_tick) + 1 - F.count(obs_date), F.lit(0)
        ).alias("n_gaps"),
    )


def panel_summary_aggregates() -> list[Column]:
    """Return aggregates for a panel's row count, missing returns and date range, usable in ``DataFrame.observe``."""
    return [
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("ret")).alias("n_missing"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    ]


def align_series(
    left: DataFrame, right: DataFrame, side_names: tuple[str, str]
) -> DataFrame:
    """Full outer join two tables that are unique by asset and day.

    ``side`` identifies the source of each row: one of the two ``side_names``, or ``both``.
    """
    joined = left.withColumn("_left", F.lit(True)).join(
        right.withColumn("_right", F.lit(True)), DAY_KEY, "full_outer"
    )
    side = (
        F.when(F.isnull("_right"), side_names[0])
        .when(F.isnull("_left"), side_names[1])
        .otherwise("both")
    )
    value_cols = [name for name in left.columns + right.columns if name not in DAY_KEY]
    return joined.select(*DAY_KEY, side.alias("side"), *value_cols)


def deduplicate_archive(file_panel: DataFrame) -> DataFrame:
    """Keep one return per asset and day across files, preferring the highest ``file_id``, then its last column.

    Files in a directory are ordered by the code points of their paths, so ``9.csv`` sorts after ``10.csv``.
    Name them by date, or zero-pad their numbers.
    """
    return (
        file_panel.filter(F.isnotnull("ret"))
        .groupBy(*DAY_KEY)
        .agg(F.max_by("ret", F.struct("file_id", "asset_ord")).alias("ret"))
    )


def compare_with_archive(existing: DataFrame, archive: DataFrame) -> DataFrame:
    """Return archive values that are missing from the ``existing`` observations or conflict with them."""
    joined = archive.withColumnRenamed("ret", "file_ret").join(
        existing.withColumnRenamed("ret", "feed_ret"), DAY_KEY, "left"
    )
    is_conflict = F.abs(F.col("file_ret") - F.col("feed_ret")) > MATCH_TOLERANCE
    outcome = F.when(F.isnull("feed_ret"), "inserted").when(is_conflict, "conflict")
    return joined.select(
        *DAY_KEY, outcome.alias("outcome"), "file_ret", "feed_ret"
    ).filter(F.isnotnull("outcome"))


def _latest_return() -> Column:
    return finite_or_null(F.max_by("ret", "record_id")).alias("ret")
