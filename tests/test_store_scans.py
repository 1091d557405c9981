"""Tests that storing signals and trading from them do not rescan a large table to fetch a few rows."""

import math
import re
from collections import Counter

import numpy as np

from tests import odd_tables
from tests.odd_tables import DATES
from tests.written_plans import written_plans
from trendspark.jobs.signal_store import SignalStore, store_signals
from trendspark.plans.models import stored_signal_study


def test_incomplete_records_use_one_scan_and_holdout_uses_partition_pruning(
    spark, odd, spark_settings
):
    with spark_settings(
        {"spark.sql.maxMetadataStringLength": "1000"}
    ), written_plans() as plans:
        stored_signal_study(spark, odd.folder)
    # Three writes scan the feed: the calendar, the signals and the incomplete records.
    assert sum("daily_returns.parquet" in plan for plan in plans) == 3
    (scoring_plan,) = (plan for plan in plans if "trendspark-features" in plan)
    assert (
        len(re.findall(r"PartitionFilters: .*asset_split#\d+ = test", scoring_plan))
        == 2
    )


def test_store_keeps_undated_duplicates_and_latest_withdrawal_per_day(spark, tmp_path):
    # All records are synthetic.
    undated = [(1, "A", None, 0.01, None)] * 2 + [(2, None, None, None, None)]
    withdrawn = [(3, "A", DATES[0], None, None), (4, "A", DATES[0], math.nan, None)] * 2
    other_rows = [
        (5, "A", DATES[0], 0.02, None),
        (6, None, DATES[1], -math.inf, None),
        (7, "A", DATES[2], 0.03, None),
    ]
    feed_path = odd_tables.write_table(
        tmp_path / "feed", "daily_returns", undated + withdrawn + other_rows
    )
    store_signals(spark, feed_path, f"{tmp_path}/store")
    store = SignalStore(spark, f"{tmp_path}/store")
    assert Counter(map(tuple, store.undated().collect())) == Counter(undated)
    assert set(map(tuple, store.withdrawals().collect())) == {
        ("A", DATES[0], 4, None),
        (None, DATES[1], 6, None),
    }


def test_empty_tables_produce_empty_report(spark, tmp_path):
    assert (
        stored_signal_study(spark, odd_tables.write_folder(tmp_path, {})).collect()
        == []
    )
