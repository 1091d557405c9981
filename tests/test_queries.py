"""Tests for query output columns, and for deterministic queries against their brute-force references."""

import datetime
import inspect

import pytest

from tests import odd_tables
from tests.brute_force import Tables
from trendspark.plans import backtests, data, evaluation, models, series, steps, trends

ALL_QUERIES = [
    query
    for module in (backtests, data, evaluation, models, series, steps, trends)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def barren(tmp_path_factory):
    """Return tables with no usable observations: only a feed with one null return, and the forecaster layers."""
    tables = odd_tables.build()
    feed = [
        row for row in tables["daily_returns"] if row[1] == "NULLS" and row[3] is None
    ]
    minimal_tables = {
        "daily_returns": feed,
        "forecaster_layers": tables["forecaster_layers"],
    }
    return Tables(
        odd_tables.write_folder(tmp_path_factory.mktemp("barren"), minimal_tables)
    )


def test_monthly_pct_change_matches_hand_computed_values(spark, tmp_path):
    returns = {(1, 30): 0.10, (1, 31): 0.20, (2, 1): -0.50, (2, 29): 0.50, (4, 2): 0.04}
    feed = [
        (n, "X", datetime.date(2024, *month_day), ret, None)
        for n, (month_day, ret) in enumerate(returns.items())
    ]
    feed += [
        (8, "Y", datetime.date(2024, 1, 31), 0.5, None),
        (9, "Y", datetime.date(2024, 2, 1), 0.1, None),
    ]
    changes_df = steps.pct_change(
        spark, odd_tables.write_folder(tmp_path, {"daily_returns": feed})
    )
    # X closes at 1.32, 0.99, 0.99 and 1.0296. Y's only January return must not leak into February.
    expected = [None, -0.25, 0.0, 0.04, None, 0.1]
    assert [
        row["pct_change"] for row in changes_df.orderBy("asset", "month_end").collect()
    ] == pytest.approx(expected)
