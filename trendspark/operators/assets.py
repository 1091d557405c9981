"""Operators for the manually maintained asset list, which may have duplicate, conflicting or mistyped codes.

The list grows with the number of assets, so it never gets a broadcast hint; Spark broadcasts it
automatically while its measured size is under the threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.functions.text import normalize_asset_code
from trendspark.operators.partitioning import with_group_totals

LISTING_COLUMNS = ["asset", "asset_class", "description"]


def blank_to_null(listings: DataFrame) -> DataFrame:
    """Replace empty strings in the listings with null, since CSV does not distinguish the two."""
    return listings.select(
        *(F.nullif(F.col(name), F.lit("")).alias(name) for name in LISTING_COLUMNS)
    )


def build_asset_dimension(listings: DataFrame) -> DataFrame:
    """Deduplicate the listings and drop those with a null asset code.

    ``copies`` is the number of source rows per listing. ``listings`` is the number of distinct
    listings per code, so a value above one indicates a conflict.
    """
    deduplicated = (
        listings.filter(F.isnotnull("asset"))
        .groupBy(*LISTING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return with_group_totals(
        deduplicated,
        ["asset"],
        {"listings": (F.sum, F.lit(1))},
        spread_by=LISTING_COLUMNS,
    )


def get_class_members(listings: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of asset and asset class."""
    return listings.select("asset", "asset_class").dropna().distinct()


def join_asset_metadata(per_asset: DataFrame, listings: DataFrame) -> DataFrame:
    """Inner join the listings to ``per_asset`` on asset code, returning one row per matched listing."""
    return listings.select(*LISTING_COLUMNS).join(per_asset, "asset")


def find_unmatched_assets(feed: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the codes found only in the feed or only in the asset list, which a metadata join would drop.

    ``near_matches`` counts codes in the other source that differ only in case or leading and trailing spaces.
    """
    tagged_codes = feed.select("asset", F.lit(True).alias("in_feed")).unionByName(
        listings.select("asset", F.lit(False).alias("in_feed"))
    )
    codes = (
        tagged_codes.filter(F.isnotnull("asset"))
        .groupBy("asset")
        .agg(
            F.bool_or("in_feed").alias("in_feed"),
            (~F.bool_and("in_feed")).alias("in_list"),
        )
        .withColumn("folded", normalize_asset_code("asset"))
    )
    in_feed = F.col("in_feed")
    in_list = F.col("in_list")
    source_counts = {
        "n_in_feed": (F.sum, in_feed.cast("int")),
        "n_in_list": (F.sum, in_list.cast("int")),
    }
    codes = with_group_totals(codes, ["folded"], source_counts, spread_by=["asset"])
    return codes.filter(in_feed != in_list).select(
        "asset",
        F.when(in_feed, "asset_list").otherwise("daily_returns").alias("missing_from"),
        F.when(in_feed, F.col("n_in_list"))
        .otherwise(F.col("n_in_feed"))
        .alias("near_matches"),
    )
