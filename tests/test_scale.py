"""Tests for physical plan structure, and for large-scale code paths forced on small data."""

import re

import pytest
from pyspark.sql import functions as F
from trendspark.operators.ordering import SLICE_COLUMN, SlicedOrder
from trendspark.plans import backtests, data, models, series, trends


def physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_hot_key_is_split_into_slices(spark, cluster_like):
    skewed_df = spark.range(8000).select(
        F.lit("hot").alias("key"), (0.5 + F.col("id") * 1e-12).alias("score")
    )
    slice_sizes = (
        SlicedOrder(["key"], ["score"]).cut(skewed_df).groupBy(SLICE_COLUMN).count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < 2000


def test_signal_pipeline_shuffles_once_after_deduplication(spark, odd, capsys):
    plan = physical_plan(trends.normalized_macd(spark, odd.folder), capsys)
    shuffles = [
        re.sub(r"#\d+", "", keys) for keys in re.findall(r"Exchange (\w+\(.*?\))", plan)
    ]
    assert shuffles == [
        "hashpartitioning(asset, 8)",
        "hashpartitioning(asset, trade_date, 8)",
    ]
    assert "partial_max_by" in plan
    assert "received_at" not in plan


@pytest.mark.parametrize(
    "query",
    [data.select_series, backtests.forecast_backtest, backtests.probability_backtest],
    ids=lambda query: query.__name__,
)
def test_assets_are_filtered_before_deduplication(
    spark, odd, capsys, cluster_like, query
):
    plan = physical_plan(query(spark, odd.folder), capsys)
    assert re.findall(
        "partial_max_by.ret|LeftSemi|FileScan parquet .record_id", plan
    ) == [
        "partial_max_by(ret",
        "LeftSemi",
        "FileScan parquet [record_id",
    ]


@pytest.mark.parametrize(
    ("query", "n_scans"),
    [(backtests.portfolio_return, 1), (backtests.compare_strategies, 0)],
)
def test_calendar_and_shared_inputs_are_not_recomputed(
    spark, odd, capsys, query, n_scans
):
    assert (
        physical_plan(query(spark, odd.folder), capsys).count("daily_returns.parquet")
        == n_scans
    )


@pytest.mark.parametrize(
    "query",
    [
        backtests.portfolio_return,
        backtests.backtest_parameter_sweep,
        data.reindex_calendar,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, odd, capsys, query):
    plan = physical_plan(query(spark, odd.folder), capsys)
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|InArrow", plan)
