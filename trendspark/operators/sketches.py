"""Approximate aggregations. Sketches are merged map-side, so no task has to hold an entire group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions.dates import business_month_end
from trendspark.operators.panel import filter_dated_records
from trendspark.operators.reshape import drop_nulls_without_pushdown

RETURN_QUANTILES = (0.01, 0.05, 0.5, 0.95, 0.99)
TREND_QUANTILES = {"q10": 0.1, "q50": 0.5, "q90": 0.9}


def return_quantiles(
    observations_df: DataFrame,
    asset_classes_df: DataFrame,
    probabilities: Sequence[float] = RETURN_QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles of daily returns per asset class, within a rank error of ``n / accuracy``."""
    class_stats_df = (
        observations_df.join(asset_classes_df, "asset")
        .groupBy("asset_class")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("ret", list(probabilities), accuracy).alias("estimate"),
            F.lit(list(probabilities)).alias("p"),
        )
    )
    quantiles_df = class_stats_df.select(
        "asset_class", "n", F.inline(F.arrays_zip("p", "estimate"))
    )
    return quantiles_df.select("asset_class", "p", "n", "estimate")


def trend_quantiles(signals_df: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate daily trend quantiles, within a rank error of ``n / accuracy``, and count positive trends."""
    daily_stats_df = (
        drop_nulls_without_pushdown(signals_df, ["trend"])
        .groupBy("trade_date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("trend") > 0).alias("n_up"),
            F.percentile_approx(
                "trend", list(TREND_QUANTILES.values()), accuracy
            ).alias("levels"),
        )
    )
    quantile_columns = (
        F.get("levels", index).alias(name) for index, name in enumerate(TREND_QUANTILES)
    )
    return daily_stats_df.select("trade_date", "n", "n_up", *quantile_columns)


def feed_coverage(feed_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct assets and asset-days per business month."""
    return (
        filter_dated_records(feed_df)
        .groupBy(business_month_end("trade_date").alias("month_end"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            _estimate_distinct_count("asset").alias("approx_assets"),
            _estimate_distinct_count("asset", "trade_date").alias("approx_asset_days"),
        )
    )


def _estimate_distinct_count(*columns: str) -> Column:
    """Estimate the distinct count with a standard error of 0.8%.

    A theta sketch keeps the 2**14 smallest hashes. Its estimate therefore depends only on
    the set of values, not on their order or duplicates, and is exact for smaller sets.
    """
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.xxhash64(*columns), 14))
