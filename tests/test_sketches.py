"""Tests that approximate queries stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.brute_force import evaluation as slow
from tests.brute_force import formulas as f
from tests.comparing import assert_same_rows, collect_rows
from trendspark.operators.evaluation import approximate_auc
from trendspark.operators.sketches import feed_coverage
from trendspark.plans import data, evaluation, series, trends


def assert_is_quantile(estimate, values, probability, rank_error, slack=0.0):
    rank_tolerance = rank_error * len(values) + 1
    assert (
        np.sum(values < estimate - slack) <= probability * len(values) + rank_tolerance
    )
    assert (
        np.sum(values <= estimate + slack) >= probability * len(values) - rank_tolerance
    )


def test_return_quantiles(spark, medium):
    rows = collect_rows(series.approx_return_quantiles(spark, medium.folder))
    returns_by_class = {
        asset_class: np.array(
            [day["ret"] for asset in assets for day in medium.series.get(asset, [])]
        )
        for asset_class, assets in medium.classes.items()
    }
    assert len(rows) == 5 * sum(len(values) > 0 for values in returns_by_class.values())
    for row in rows:
        assert row["n"] == len(returns_by_class[row["asset_class"]])
        assert_is_quantile(
            row["estimate"], returns_by_class[row["asset_class"]], row["p"], 0.001
        )


def test_trend_quantiles(spark, medium):
    trends_by_date = f.group_rows(
        [day for day in medium.days.values() if f.is_finite(day["trend"])], "trade_date"
    )
    rows = collect_rows(trends.approx_trend_quantiles(spark, medium.folder))
    assert len(rows) == len(trends_by_date)
    for row in rows:
        values = f.column(trends_by_date[row["trade_date"]], "trend")
        assert (row["n"], row["n_up"]) == (len(values), np.sum(values > 0))
        for name, probability in (("q10", 0.1), ("q50", 0.5), ("q90", 0.9)):
            assert_is_quantile(row[name], values, probability, 0.01, slack=1e-6)


def test_coverage_is_exact_at_low_cardinality(spark, odd):
    dated_rows = [
        row | {"month_end": f.month_end(row["trade_date"])}
        for row in odd.feed
        if row["trade_date"]
    ]
    expected = [
        {"month_end": month, "n_rows": len(rows)}
        | {"approx_assets": len(f.distinct(rows, "asset"))}
        | {"approx_asset_days": len(f.distinct(rows, "asset", "trade_date"))}
        for month, rows in f.group_rows(dated_rows, "month_end").items()
    ]
    assert_same_rows(
        data.approx_active_assets(spark, odd.folder), expected, "month_end"
    )


def test_coverage_at_high_cardinality_is_within_tolerance_and_ignores_duplicates(spark):
    feed = spark.range(200_000).selectExpr(
        "string(id div 4) AS asset", "date'2024-05-06' + int(id % 4) AS trade_date"
    )
    baseline = feed_coverage(feed.coalesce(1)).first()
    with_duplicates = feed_coverage(feed.union(feed.orderBy(F.desc("asset")))).first()
    assert (
        baseline[2:]
        == with_duplicates[2:]
        == pytest.approx((50_000, 200_000), rel=0.03)
    )


def test_approximate_auc_per_run(spark, odd):
    exact = [row for row in slow.roc_auc(odd) if f.is_finite(row["auc"])]
    assert_same_rows(
        evaluation.approx_roc_auc(spark, odd.folder), exact, "run_id", absolute=0.003
    )


@pytest.mark.parametrize(
    "distort", [lambda x: 0.5 + x * 1e-9, np.round, lambda x: np.maximum(x, 1)]
)
def test_approximate_auc_with_clustered_or_tied_scores(spark, distort):
    rng = np.random.default_rng(3)
    labels = rng.choice([-1, 1], 30_000, p=[0.97, 0.03])
    scores = distort(rng.normal(size=len(labels)) + 0.4 * labels)
    scores_df = spark.createDataFrame(
        pd.DataFrame({"run": 1, "label": labels, "score": scores})
    )
    assert approximate_auc(scores_df, ["run"]).first()["auc"] == pytest.approx(
        f.auc(labels, scores), abs=0.003
    )
