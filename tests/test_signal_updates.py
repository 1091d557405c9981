"""Tests comparing incremental signal store updates with a brute-force recompute of the full feed."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from tests import odd_tables
from tests.brute_force import Tables
from tests.comparing import assert_same_rows
from tests.restarting import data_files, stopping_at
from trendspark.jobs.signal_store import (
    IncompleteStoreError,
    SignalStore,
    store_signals,
    update_signals,
)
from trendspark.operators.restating import restate_signals
from trendspark.sources.outputs import InputsChangedError, Outputs
from trendspark.sources.tables import DAILY_RETURNS

DAY_KEY = "asset trade_date"
LATEST_RECORD_ID = 10**12


def write_feed(path, rows):
    return odd_tables.write_table(path, "daily_returns", rows)


def assert_store_matches(store, tables):
    expected = [
        day | {"cal_idx": day["tick"], "cal_last": len(tables.calendar) - 1}
        for day in tables.days.values()
    ]
    assert_same_rows(store.rows, expected, DAY_KEY)
    assert (
        dict(store.calendar.select("trade_date", "cal_idx").collect())
        == tables.calendar
    )
    assert store.undated().count() == sum(
        row["trade_date"] is None for row in tables.feed
    )


def get_asset_dates(tables, asset):
    return sorted(date for code, date in tables.days if code == asset)


@pytest.fixture(scope="module")
def updated(spark, odd, tmp_path_factory):
    """Build a store from a partial feed, apply the remaining rows as an update, and return the updated store's path.

    The initial load omits the final months, one entire earlier date, and a seventh of the records after that date.
    """
    folder = tmp_path_factory.mktemp("updates")
    gap_date = odd_tables.DATES[600]
    cutoff_date = odd_tables.DATES[-60]

    def is_in_update(row):
        date = row["trade_date"] or odd_tables.DATES[601]
        return (
            date == gap_date
            or date >= cutoff_date
            or (date > gap_date and row["record_id"] % 7 == 0)
        )

    history_path = write_feed(
        folder / "history", [row for row in odd.feed if not is_in_update(row)]
    )
    store_signals(spark, history_path, f"{folder}/first", buckets=3)
    write_feed(folder / "history", [])
    delivery_path = write_feed(
        folder / "delivery", list(filter(is_in_update, odd.feed))
    )
    update_signals(spark, f"{folder}/first", delivery_path, f"{folder}/second")
    return f"{folder}/second"


def test_incremental_update_matches_full_recompute(spark, odd, updated):
    assert_store_matches(SignalStore(spark, updated), odd)
    assert len(data_files(updated, "signals")) == 3


def test_late_records_do_not_overwrite_newer_records_after_restart(
    spark, odd, updated, tmp_path
):
    dates = get_asset_dates(odd, "LONG1")
    withdrawn = dates[0]
    corrected = dates[400]
    reinstated = dates[500]
    last = dates[-1]
    newer_rows = [
        (LATEST_RECORD_ID + 10, "LONG1", withdrawn, None, None),
        (LATEST_RECORD_ID + 11, "LONG1", corrected, 0.05, None),
        (LATEST_RECORD_ID + 12, "LONG1", reinstated, math.nan, None),
        (LATEST_RECORD_ID + 13, "LONG1", last, math.inf, None),
        (LATEST_RECORD_ID + 14, "NEW", datetime.date(2019, 1, 2), 0.01, None),
    ]
    late_rows = [
        (LATEST_RECORD_ID + n, "LONG1", date, 0.3, None)
        for n, date in enumerate([withdrawn, corrected, last])
    ]
    late_rows += [
        (LATEST_RECORD_ID + 20, "LONG1", reinstated, -0.02, None),
        newer_rows[1],
    ]
    update_signals(
        spark, updated, write_feed(tmp_path / "newer", newer_rows), f"{tmp_path}/third"
    )

    job_args = (
        spark,
        f"{tmp_path}/third",
        write_feed(tmp_path / "late", late_rows),
        f"{tmp_path}/fourth",
    )
    with stopping_at(Outputs, "_mark_complete", 4):
        update_signals(*job_args)
    with pytest.raises(IncompleteStoreError):
        SignalStore(spark, f"{tmp_path}/fourth")
    calendar_files = data_files(tmp_path, "fourth/calendar")
    update_signals(*job_args)
    assert data_files(tmp_path, "fourth/calendar") == calendar_files

    tables = Tables(
        odd_tables.write_folder(
            tmp_path / "whole", {"daily_returns": [*odd.feed, *newer_rows, *late_rows]}
        )
    )
    assert_store_matches(SignalStore(spark, f"{tmp_path}/fourth"), tables)


def test_recomputes_only_rows_from_changed_date_onward(spark, odd, updated):
    store = SignalStore(spark, updated)
    changed_date = get_asset_dates(odd, "LONG1")[-5]
    sentinel_df = store.rows.withColumns(
        {"record_id": F.lit(0).cast("long"), "price": F.lit(-7.0)}
    )
    unchanged_rows = [
        (1, *key, float(day["ret"]))
        for key, day in odd.days.items()
        if key[1] < changed_date
    ]
    schema = "record_id bigint, asset string, trade_date date, ret double"
    updates_df = spark.createDataFrame(
        [*unchanged_rows, (1, "LONG1", changed_date, 0.05)], schema
    )
    recomputed_df = restate_signals(
        sentinel_df, updates_df, store.calendar, store.rule
    ).filter("price != -7")
    assert sorted(recomputed_df.select(*DAY_KEY.split()).collect()) == [
        ("LONG1", day) for day in get_asset_dates(odd, "LONG1")[-5:]
    ]


def test_update_does_not_shuffle_bucketed_store(spark, odd, updated, capsys):
    store = SignalStore(spark, updated)
    store.after(DAILY_RETURNS.load(spark, odd.folder), store.calendar).repartition(
        store.buckets, "asset"
    ).explain()
    ancestors, n_scans = {}, 0
    for line in capsys.readouterr().out.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = {
            level: node for level, node in ancestors.items() if level < depth
        } | {depth: line}
        if "Bucketed: true" in line:
            n_scans += 1
            assert not any("Exchange" in node for node in ancestors.values())
    assert n_scans == 2


def test_rejects_in_place_update(spark, updated, tmp_path):
    with pytest.raises(InputsChangedError):
        update_signals(spark, updated, write_feed(tmp_path / "delivery", []), updated)
