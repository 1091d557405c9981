"""Pivot a long table to wide format, with one column per asset, in sheets of bounded width.

A single pivot would need every asset code in one schema and in every row. Sheets keep each
row small regardless of the number of assets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.functions.numeric import floor_divide
from trendspark.operators.ordering import with_row_number
from trendspark.sources.scratch import materialize

SHEET_WIDTH = 60


def build_sheet_headers(df: DataFrame, width: int = SHEET_WIDTH) -> DataFrame:
    """Assign assets to sheets in code-point order and return each ``sheet`` with its ``assets``."""
    numbered_df = with_row_number(df.select("asset").distinct(), ["asset"], "asset_no")
    sheet = floor_divide(F.col("asset_no") - 1, width).cast("int").alias("sheet")
    headers_df = numbered_df.groupBy(sheet).agg(
        F.sort_array(F.collect_list("asset")).alias("assets")
    )
    return materialize(headers_df, "sheets")


def to_wide(
    df: DataFrame,
    value_column: str,
    headers_df: DataFrame,
    width: int = SHEET_WIDTH,
    index: Sequence[str] = ("trade_date",),
) -> DataFrame:
    """Pivot to one row per sheet and ``index``, with each asset's value or null in the ``cells`` array."""
    layout_df = headers_df.select(
        "sheet",
        F.get("assets", 0).alias("first_asset"),
        F.size("assets").alias("_width"),
        F.posexplode("assets").alias("_column", "asset"),
    )
    # Repartition by sheet before pivoting to avoid shuffling a sparse wide row for every value.
    pivoted_df = (
        df.join(layout_df, "asset")
        .repartition("sheet")
        .groupBy("sheet", *index, "first_asset", "_width")
        .pivot("_column", list(range(width)))
        .agg(F.first(value_column))
    )
    cells = F.slice(F.array(*map(str, range(width))), 1, F.col("_width"))
    return pivoted_df.select("sheet", *index, "first_asset", cells.alias("cells"))
