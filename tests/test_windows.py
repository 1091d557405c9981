"""Tests for exponentially weighted and rolling windows, focusing on numerical edge cases."""

import datetime

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import formulas as f
from trendspark.operators.exponential import ewm_mean, ewm_std, alpha_from_span
from trendspark.operators.performance import performance_report
from trendspark.operators.rolling import rolling_std, rolling_sum, with_rolling_moments
from trendspark.operators.series import CALENDAR_CLOCK, pct_change, slice_rows
from trendspark.operators.signals import (
    TrendRule,
    with_price,
    with_price_means,
    with_signals,
)

NAN = np.nan
START_DATE = datetime.date(1900, 1, 1)


def make_series_df(spark, values, ticks=None):
    ticks = np.arange(len(values)) if ticks is None else np.asarray(ticks)
    dates = [START_DATE + datetime.timedelta(int(tick)) for tick in ticks]
    data = {
        "asset": "A",
        "trade_date": dates,
        "cal_idx": ticks,
        "cal_last": ticks[-1],
        "ret": values,
    }
    return spark.createDataFrame(pd.DataFrame(data)).withColumn(
        "ret", F.nanvl("ret", F.lit(None))
    )


def collect_sorted_by_date(df, column):
    return (
        df.select("trade_date", column)
        .toPandas()
        .sort_values("trade_date")
        .iloc[:, 1]
        .to_numpy(float)
    )


def test_worked_example(spark):
    df = make_series_df(spark, [0.01, -0.02, NAN, 0.03, 0.03, -0.01])
    prices_df = with_price_means(with_price(df.dropna()), [8])
    sigma_df = ewm_std(df, "ret", alpha_from_span(60), "sigma", CALENDAR_CLOCK)
    moments_df = with_rolling_moments(df, ["ret"], [2], CALENDAR_CLOCK)
    for result_df, column, expected in [
        (prices_df, "price", [1, 0.9898, 1.019494, 1.05007882, 1.03957803]),
        (prices_df, pct_change("price"), [NAN, -0.0102, 0.03, 0.03, -0.01]),
        (prices_df, "mean_8", [1, 0.99456, 1.00400246, 1.01792051, 1.02347838]),
        (
            sigma_df,
            "sigma",
            [NAN, 0.0212132, 0.0212132, 0.02538416, 0.02358249, 0.02287624],
        ),
        (moments_df, rolling_std("ret", 2), [NAN, 0.0212132, NAN, NAN, 0, 0.02828427]),
    ]:
        np.testing.assert_allclose(
            collect_sorted_by_date(result_df, column), expected, atol=1e-8
        )
    report = performance_report(df).first()
    assert report[1:] == pytest.approx(
        (6, 5, 5.569146, 4.105026, 0.361994, -0.02, 12.699606, 205.251281), abs=1e-6
    )


def test_price_includes_first_return_without_reset(spark):
    prices_df = with_price(make_series_df(spark, [0.1, 0.1]), reset_first=False)
    np.testing.assert_allclose(collect_sorted_by_date(prices_df, "price"), [1.1, 1.21])


def test_ewm_matches_pandas_across_many_blocks(spark):
    rng = np.random.default_rng(1)
    values = pd.Series(
        np.where(rng.random(40_000) < 0.1, NAN, 5 + rng.normal(size=40_000))
    )
    df = make_series_df(spark, values)
    alphas = {"fast": 0.5, "middle": 1 / 8, "slow": 1 / 96}
    means_df = ewm_mean(df, "ret", alphas, CALENDAR_CLOCK)
    for name, alpha in alphas.items():
        np.testing.assert_allclose(
            collect_sorted_by_date(means_df, name),
            values.ewm(alpha=alpha).mean(),
            rtol=1e-11,
        )
    for alpha in (0.5, 2 / 61):
        stddevs = collect_sorted_by_date(
            ewm_std(df, "ret", alpha, "sigma", CALENDAR_CLOCK), "sigma"
        )
        np.testing.assert_allclose(stddevs, values.ewm(alpha=alpha).std(), rtol=1e-10)


@pytest.mark.parametrize(
    ("values", "ticks"),
    [
        ([0.1] * 50, None),
        ([0.01, -0.02] + [0.0] * 3000, None),
        ([0.01, -0.02] + [0.003] * 700, None),
        (1e6 + np.sin(np.arange(200)), None),
        ([0.01, -0.02, 0.03, 0.01], [0, 1, 3000, 3001]),
    ],
    ids=["constant", "gone_quiet", "stuck", "large_level", "long_gap"],
)
def test_ewm_std_preserves_relative_precision(spark, values, ticks):
    sigma_df = ewm_std(
        make_series_df(spark, values, ticks), "ret", 2 / 61, "sigma", CALENDAR_CLOCK
    )
    expected = f.ewm_stds(np.array(values), 59 / 61, ticks)
    np.testing.assert_allclose(
        collect_sorted_by_date(sigma_df, "sigma"), expected, rtol=1e-8, atol=0
    )


def test_rolling_std_is_unaffected_by_outliers_outside_window(spark):
    values = np.concatenate(
        [[1e9, -1e9], 1 + 1e-6 * np.sin(np.arange(150)), np.full(150, 0.1)]
    )
    df = with_rolling_moments(
        make_series_df(spark, values), ["ret"], [21, 63], CALENDAR_CLOCK
    )
    for width in (21, 63):
        expected = f.rolling_deviations(values, width)
        np.testing.assert_allclose(
            collect_sorted_by_date(df, rolling_std("ret", width)),
            expected,
            rtol=1e-8,
            atol=0,
        )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    steps=st.lists(
        st.tuples(
            st.sampled_from([1] * 12 + [2, 9]),
            st.sampled_from([0.1] * 4 + [-0.3, 0.0, 2.5] * 3 + [NAN]),
        ),
        min_size=30,
        max_size=90,
    ),
    widths=st.sets(st.integers(2, 9), min_size=1, max_size=3),
)
def test_rolling_windows_with_gaps_and_nulls(spark, steps, widths):
    gaps, values = map(np.array, zip(*steps))
    ticks = np.cumsum(gaps)
    df = with_rolling_moments(
        make_series_df(spark, values, ticks), ["ret"], widths, CALENDAR_CLOCK
    )
    stat_cols = [
        stat_fn("ret", width)
        for width in widths
        for stat_fn in (rolling_sum, rolling_std)
    ]
    expected = [
        ref_fn(values, width, ticks)
        for width in widths
        for ref_fn in (f.rolling_sums, f.rolling_deviations)
    ]
    actual = df.orderBy("trade_date").select(stat_cols).toPandas().to_numpy(float).T
    np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_custom_trend_rule_matches_reference(spark):
    returns = np.random.default_rng(2).normal(0, 0.01, 40)
    rule = TrendRule(speeds=((2, 5),), price_window=4, signal_window=7)
    price = f.prices(returns)
    scaled_macd = (
        f.ewm_means(price, 1 / 2) - f.ewm_means(price, 4 / 5)
    ) / f.rolling_deviations(price, 4)
    trend = collect_sorted_by_date(
        with_signals(make_series_df(spark, returns), rule), "trend"
    )
    np.testing.assert_allclose(
        trend, scaled_macd / f.rolling_deviations(scaled_macd, 7)
    )


def test_metrics_that_overflow_are_null(spark):
    report = performance_report(make_series_df(spark, [1e200, 2e200, -0.5])).first()
    assert report[1:] == (
        3,
        3,
        None,
        None,
        None,
        None,
        pytest.approx(5.499e201, rel=1e-3),
        None,
    )


def test_slice_rows(spark):
    df = make_series_df(spark, np.arange(6.0))
    assert list(collect_sorted_by_date(slice_rows(df, offset=4), "ret")) == [4, 5]
    assert list(collect_sorted_by_date(slice_rows(df, offset=1, tail=3), "ret")) == [
        3,
        4,
        5,
    ]


def test_invalid_window_parameters_raise(spark):
    df = make_series_df(spark, [0.1])
    with pytest.raises(ValueError, match="alpha"):
        ewm_mean(df, "ret", {"mean": 1.0}, CALENDAR_CLOCK)
    with pytest.raises(ValueError, match="two ticks"):
        with_rolling_moments(df, ["ret"], [1], CALENDAR_CLOCK)
    with pytest.raises(ValueError, match="short time scale"):
        TrendRule(speeds=((8, 24), (8, 48)))
