"""Export and import the asset summary as transposed CSV sheets, with statistics as rows and assets as columns."""

from pyspark.sql import DataFrame, SparkSession

from trendspark.operators import panel, statistics
from trendspark.operators.flipping import LineSpec, SheetLayout
from trendspark.operators.sheets import SHEET_WIDTH
from trendspark.sources.outputs import Outputs
from trendspark.sources.sheet_csv import read_transposed, write_transposed
from trendspark.sources.tables import ASSET_LIST, DAILY_RETURNS

# The label, source column and data type of each row in a summary sheet.
SUMMARY_LINES = (
    LineSpec("Asset", "asset", "string"),
    LineSpec("Start", "start_date", "date"),
    LineSpec("Mean", "mean", "double"),
    LineSpec("Std", "std", "double"),
    LineSpec("Skew", "skew", "double"),
    LineSpec("Kurt", "kurt", "double"),
    LineSpec("Sharpe Ratio", "sharpe", "double"),
    LineSpec("ASSET_CLASS", "asset_class", "string"),
    LineSpec("FUTURES", "description", "string"),
)


def export_summary_sheets(
    spark: SparkSession,
    returns: str,
    assets: str,
    output: str,
    width: int = SHEET_WIDTH,
) -> DataFrame:
    """Write the asset summary as CSV files under ``summary_sheets``, with up to ``width`` listing columns per file.

    A rerun overwrites all sheets. Returns the rows read back from the files, with cells in ``texts`` or ``numbers``.
    """
    layout = SheetLayout(SUMMARY_LINES, width)
    folder = Outputs(spark, output).path("summary_sheets")
    observations_df = panel.observations(DAILY_RETURNS.read(spark, returns))
    write_transposed(
        layout.flip(
            statistics.asset_summary(observations_df, ASSET_LIST.read(spark, assets))
        ),
        folder,
    )
    return layout.by_kind(read_transposed(spark, folder, layout))


def import_summary_sheets(
    spark: SparkSession, folder: str, output: str, width: int = SHEET_WIDTH
) -> DataFrame:
    """Load summary sheets into the typed ``asset_summary`` table. ``width`` must match the value used for export."""
    layout = SheetLayout(SUMMARY_LINES, width)
    columns = (
        "row_no",
        "asset",
        "asset_class",
        "description",
        "start_date",
        *statistics.SUMMARY_STATISTICS,
    )
    summary_df = layout.restore(read_transposed(spark, folder, layout)).select(*columns)
    return Outputs(spark, output).write("asset_summary", summary_df)
