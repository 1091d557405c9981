"""Incremental updates to stored tables as deliveries, corrections and withdrawals arrive."""

import datetime
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.jobs.running import run_concurrently, write_tables
from trendspark.operators import panel, signals
from trendspark.operators.panel import DAY_KEY
from trendspark.operators.signals import STANDARD_RULE, TrendRule
from trendspark.sources import wide_csv
from trendspark.sources.batches import DELETED_COLUMN, BatchStore, BatchTable
from trendspark.sources.filesystem import join_path
from trendspark.sources.outputs import InputsChangedError, Outputs, fingerprint
from trendspark.sources.tables import DAILY_RETURNS

RECORDS = BatchTable("panel", keys=tuple(DAY_KEY), version="record_id")
QUARANTINE = BatchTable("quarantine")
DIFFERENCES = BatchTable("differences")
CONFLICTS = BatchTable("conflicts", keys=tuple(DAY_KEY))
REJECTED_LINES = BatchTable("quarantine", keys=("file_id", "line_no"))
SIGNALS = BatchTable("signals", keys=tuple(DAY_KEY))


class StoredPanel:
    """The current return for each asset and day, combined from the feed and archived files."""

    def __init__(self, spark: SparkSession, root: str):
        self.deliveries = BatchStore(spark, join_path(root, "deliveries"))
        self.backfills = BatchStore(spark, join_path(root, "backfills"))

    def merge(self, delivery: DataFrame, batch: int, stamp: str) -> None:
        """Upsert one batch of feed rows unless it was already applied. ``stamp`` is the batch's fingerprint.

        Only the batch is written. Reads deduplicate by keeping the highest ``record_id``, so
        a late-arriving older record never overwrites a newer one.
        """
        store = self.deliveries
        if batch >= store.next_batch():
            write_tables(
                store,
                batch,
                {
                    RECORDS: panel.build_current_panel(delivery),
                    QUARANTINE: panel.undated(delivery),
                },
            )
            store.commit(batch, stamp)
        elif store.stamp_of(batch) != stamp:
            raise InputsChangedError(
                f"this delivery is not batch {batch} of {store.root}; the next is {store.next_batch()}"
            )

    def records(self) -> DataFrame:
        """Return the latest feed record for each asset and day; ``ret`` is null after a withdrawal."""
        return self.deliveries.read(RECORDS)

    def observations(self) -> DataFrame:
        """Return the feed's daily returns, with gaps backfilled from the archive."""
        feed_returns = panel.filter_observations(self.records())
        if not self.backfills.next_batch():
            return feed_returns
        backfilled = self.backfills.read(DIFFERENCES).filter(
            F.col("outcome") == "inserted"
        )
        return feed_returns.join(backfilled, DAY_KEY, "full_outer").select(
            *DAY_KEY, F.coalesce("ret", "file_ret").alias("ret")
        )

    def backfill(self, lines: DataFrame) -> DataFrame:
        """Backfill missing returns from wide CSV lines and return the inserted and conflicting rows.

        Conflicts are keyed by asset and day, and rejected lines by file and line, so reruns are idempotent.
        """
        store = self.backfills
        batch = self.backfills.next_batch()
        archive = panel.deduplicate_archive(wide_csv.parse_panel(lines))
        tables = {
            DIFFERENCES: panel.compare_with_archive(self.observations(), archive),
            REJECTED_LINES: wide_csv.find_rejected_lines(lines),
        }
        differences, _ = write_tables(store, batch, tables)
        store.write(
            CONFLICTS, batch, differences.filter(F.col("outcome") == "conflict")
        )
        store.commit(batch)
        return differences


class StoredSignals:
    """A signal table that is updated incrementally from each affected asset's earliest changed date."""

    def __init__(self, spark: SparkSession, root: str, rule: TrendRule = STANDARD_RULE):
        self.store = BatchStore(spark, root)
        self._rule = rule

    def read(self) -> DataFrame:
        """Read the current signal table."""
        return self.store.read(SIGNALS).select(*signals.SIGNAL_COLUMNS)

    def refresh(self, feed: DataFrame, new_records: DataFrame, stamp: str) -> DataFrame:
        """Apply the ``new_records`` from ``feed`` and return the changed rows with their ``outcome``.

        ``stamp`` is the fingerprint of the inputs. If it matches the latest refresh, that refresh's changes are
        returned and nothing is written.
        """
        batch = self.store.next_batch()
        if self.store.stamp_of(batch - 1) == stamp:
            return self.store.read_batch(SIGNALS, batch - 1).drop(DELETED_COLUMN)
        if batch:
            restart_dates = (
                panel.filter_dated_records(new_records)
                .groupBy("asset")
                .agg(F.min("trade_date").alias("restart_date"))
            )
            affected_histories = panel.histories(
                panel.feed_of(feed, restart_dates), panel.FeedLayout.of(feed)
            )
            changes = signals.compute_signal_changes(
                self.read(), affected_histories, restart_dates, self._rule
            )
        else:
            changes = signals.signal_table(panel.histories(feed), self._rule).select(
                *DAY_KEY,
                F.lit("inserted").alias("outcome"),
                "price",
                "trend",
                "position",
            )
        flagged_changes = changes.withColumn(
            DELETED_COLUMN, F.col("outcome") == "deleted"
        )
        written = self.store.write(SIGNALS, batch, flagged_changes)
        self.store.commit(batch, stamp)
        return written.drop(DELETED_COLUMN)


def merge_delivery(
    spark: SparkSession, returns: str, output: str, batch: int
) -> DataFrame:
    """Upsert one numbered delivery of feed rows into the stored panel.

    Replaying a delivery is a no-op. Reusing a batch number for different files raises ``InputsChangedError``.
    """
    stored_panel = StoredPanel(spark, output)
    stored_panel.merge(
        DAILY_RETURNS.read(spark, returns), batch, fingerprint(spark, [returns])
    )
    return stored_panel.records()


def merge_feed(
    spark: SparkSession, returns: str, output: str, batches: int = 3
) -> DataFrame:
    """Build the stored panel from a full feed, in batches that cover equal arrival-time intervals."""
    feed = DAILY_RETURNS.read(spark, returns)
    _, (earliest, latest) = run_concurrently(
        spark,
        lambda: Outputs.resume(spark, output, [returns], batches),
        lambda: feed.agg(F.min("received_at"), F.max("received_at")).first(),
    )
    cutoffs = (
        [earliest + (latest - earliest) * i / batches for i in range(1, batches)]
        if earliest
        else []
    )
    stored_panel = StoredPanel(spark, output)
    for batch, arrival_filter in enumerate(_arrival_range_filters(cutoffs)):
        stored_panel.merge(feed.filter(arrival_filter), batch, "part of the whole feed")
    return stored_panel.records()


def backfill_panel(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Backfill gaps in the stored panel from a folder of wide CSV files and report conflicts."""
    return StoredPanel(spark, output).backfill(wide_csv.read_lines(spark, folder))


def refresh_signals(
    spark: SparkSession,
    returns: str,
    output: str,
    since: datetime.datetime,
    rule: TrendRule = STANDARD_RULE,
) -> DataFrame:
    """Update the stored signal table with the rows received at or after ``since``.

    If the table does not exist, it is first built from the rows received before that time. Rerunning the
    latest refresh on unchanged files writes nothing. The rule cannot change once the table is built.
    """
    feed = DAILY_RETURNS.read(spark, returns)
    is_historical, is_new = _arrival_range_filters([since])
    stored_signals = StoredSignals(spark, output, rule)
    if not stored_signals.store.next_batch():
        stored_signals.refresh(
            feed.filter(is_historical), feed.filter(is_historical), repr(rule)
        )
    elif (stored_rule := stored_signals.store.stamp_of(0)) != repr(rule):
        raise InputsChangedError(
            f"{output} holds the signals of {stored_rule}; use a new folder"
        )
    return stored_signals.refresh(
        feed, feed.filter(is_new), fingerprint(spark, [returns], since)
    )


def _arrival_range_filters(cutoffs: Sequence[datetime.datetime]) -> list[Column]:
    """Return predicates that split rows into disjoint ``received_at`` ranges at the given cutoffs."""
    # Pass cutoffs as strings, because a datetime literal would be shifted by the system time zone.
    lower_bounds = [
        F.col("received_at") >= F.lit(str(cutoff)).cast("timestamp_ntz")
        for cutoff in cutoffs
    ]
    return [
        start & ~end
        for start, end in pairwise([F.lit(True), *lower_bounds, F.lit(False)])
    ]
