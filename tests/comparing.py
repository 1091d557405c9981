"""Order-independent assertions for comparing query results with expected rows."""

import math

import numpy as np

from tests.brute_force import formulas as f


def collect_rows(df):
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected, key, relative=1e-7, absolute=1e-9):
    """Assert that both inputs have the same unique keys and match on every column of ``actual``.

    Expected rows may have extra columns, and an expected NaN requires a null in the result. Columns missing
    from the result are detected by :func:`tests.schemas.checked`, not here.
    """
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    expected = list(expected)
    actual_by_key, expected_by_key = (
        {tuple(row[name] for name in key.split()): row for row in rows}
        for rows in (actual, expected)
    )
    assert len(actual_by_key) == len(actual), "the result repeats a key"
    assert len(expected_by_key) == len(expected), "the expected rows repeat a key"
    missing = list(expected_by_key.keys() - actual_by_key.keys())
    extra = list(actual_by_key.keys() - expected_by_key.keys())
    assert (
        not missing and not extra
    ), f"{len(missing)} missing: {missing[:3]}; {len(extra)} surplus: {extra[:3]}"
    mismatches = [
        (row_key, name, value, expected_by_key[row_key][name])
        for row_key, row in actual_by_key.items()
        for name, value in row.items()
        if not _values_match(value, expected_by_key[row_key][name], relative, absolute)
    ]
    assert not mismatches, f"{len(mismatches)} values differ, such as {mismatches[:3]}"


def assert_portfolio_matches_trades(trades, outputs, variant):
    """Assert that a model job's ``portfolio_returns`` and ``report`` match an equal-weight portfolio of its trades."""
    expected = [
        {
            "variant": variant,
            "trade_date": date,
            "port_ret": f.mean_of(f.column(rows, "strat_ret")),
        }
        | {"n_assets": sum(row["strat_ret"] is not None for row in rows)}
        for date, rows in f.group_rows(trades, "trade_date", order="trade_date").items()
    ]
    returns = f.column(expected, "port_ret")
    f.assign_columns(
        expected,
        equity=np.where(np.isnan(returns), np.nan, f.growth(returns)),
        cum_ret=f.growth(returns) - 1,
    )
    portfolio_df = outputs.read("portfolio_returns")
    report_df = outputs.read("report")
    metrics = {"variant": variant} | f.metrics(returns)
    assert (
        set(portfolio_df.columns) == expected[0].keys()
        and set(report_df.columns) == metrics.keys()
    )
    assert_same_rows(portfolio_df, expected, "trade_date")
    assert_same_rows(report_df, [metrics], "variant")


def _values_match(actual, expected, relative, absolute):
    if isinstance(expected, (float, np.floating)) and math.isnan(expected):
        expected = None
    if (
        isinstance(actual, list)
        and isinstance(expected, (list, np.ndarray))
        and len(actual) == len(expected)
    ):
        return all(
            _values_match(*pair, relative, absolute) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=relative, abs_tol=absolute)
    return actual == expected
