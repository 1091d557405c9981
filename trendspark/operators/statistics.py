"""Descriptive statistics for assets and the feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.functions import aggregates
from trendspark.functions.dates import business_month_end
from trendspark.operators.assets import join_asset_metadata
from trendspark.operators.calendar import to_monthly_series, resample_month_end
from trendspark.operators.ordering import with_row_number
from trendspark.operators.series import ASSET_SERIES, forward_fill, pct_change
from trendspark.operators.signals import with_ex_ante_volatility, with_price
from trendspark.sources.scratch import materialize

SUMMARY_STATISTICS = ["mean", "std", "skew", "kurt", "sharpe"]
SUMMARY_ORDER = ["asset_class", "description", "asset"]
SUMMARY_DIGITS = 4


def annualized_moments(observations_df: DataFrame) -> DataFrame:
    """Compute each asset's start date and the moments of the daily changes in its price index."""
    changes_df = with_price(observations_df).withColumn("change", pct_change("price"))
    return changes_df.groupBy("asset").agg(
        F.min("trade_date").alias("start_date"),
        F.count("change").alias("n_changes"),
        aggregates.annual_mean("change").alias("mean"),
        aggregates.annual_volatility("change").alias("std"),
        aggregates.sharpe_ratio("change").alias("sharpe"),
        aggregates.sample_skewness("change").alias("skew"),
        aggregates.sample_kurtosis("change").alias("kurt"),
    )


def round_stats(
    df: DataFrame, columns: Sequence[str], digits: int = SUMMARY_DIGITS
) -> DataFrame:
    """Round ``columns`` to ``digits`` decimal places using half-even rounding."""
    return df.withColumns({name: F.bround(name, digits) for name in columns})


def sort_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``row_no`` to a report, sorting by ``columns`` in code-point order with nulls last."""
    return with_row_number(df, [F.asc_nulls_last(name) for name in columns], "row_no")


def asset_summary(observations_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Return the start date and return statistics of every listed asset, numbered by class and description."""
    moments_df = annualized_moments(observations_df).select(
        "asset", "start_date", *SUMMARY_STATISTICS
    )
    # Materialize first: a global sort samples its input, which would evaluate the windows twice.
    moments_df = materialize(round_stats(moments_df, SUMMARY_STATISTICS), "moments")
    return sort_report(join_asset_metadata(moments_df, listings_df), SUMMARY_ORDER)


def monthly_asset_panel(observations_df: DataFrame) -> DataFrame:
    """Return the price and ex-ante volatility at each business month end in an asset's history.

    Months without observations are forward-filled. The first month's price is set to 1.
    """
    monthly_series = to_monthly_series(ASSET_SERIES)
    month_end_df = resample_month_end(
        with_ex_ante_volatility(with_price(observations_df)), ["price", "vol"]
    )
    is_first = F.row_number().over(monthly_series.ordered) == 1
    return forward_fill(month_end_df, ["price", "vol"], monthly_series).withColumn(
        "price", F.when(is_first, 1.0).otherwise(F.col("price"))
    )


def monthly_changes(observations_df: DataFrame) -> DataFrame:
    """Compute ``pct_change``, each asset's return between consecutive business month ends.

    It is null for the first month and after a total loss, and 0 for a month without observations.
    """
    monthly_series = to_monthly_series(ASSET_SERIES)
    month_end_df = resample_month_end(
        with_price(observations_df, reset_first=False), ["price"]
    )
    change = pct_change("price", monthly_series).alias("pct_change")
    return forward_fill(month_end_df, ["price"], monthly_series).select(
        "asset", "month_end", change
    )


def monthly_returns(panel_df: DataFrame) -> DataFrame:
    """Compute the return count, last return and compounded return per asset and business month in the panel."""
    return panel_df.groupBy(
        "asset", business_month_end("trade_date").alias("month_end")
    ).agg(
        F.count("ret").alias("n_obs"),
        aggregates.last_non_null("ret", "trade_date").alias("last_ret"),
        (F.product(1 + F.col("ret")) - 1).alias("month_ret"),
    )
