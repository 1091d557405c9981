"""Transposed reports as CSV: one file per sheet under ``sheet=<n>``, with the statistic name in the first column.

Strings round-trip exactly. A null is written as an empty field, and an empty string as a pair of quotes.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendspark.operators.flipping import SheetLayout
from trendspark.sources.quoted_csv import VERBATIM_OPTIONS, write_by_sheet
from trendspark.sources.scratch import materialize


def write_transposed(lines_df: DataFrame, path: str) -> None:
    """Write a transposed report, overwriting all sheets under ``path``."""
    records_df = materialize(
        lines_df.withColumn(
            "fields", F.array_prepend("cells", F.col("statistic"))
        ).drop("cells"),
        "sheets",
    )
    write_by_sheet(records_df, records_df.select(F.size("fields")), "line_no", path)


def read_transposed(spark: SparkSession, path: str, layout: SheetLayout) -> DataFrame:
    """Read the output of :func:`write_transposed`. Fails if a sheet is too wide or its lines differ from ``layout``."""
    cell_cols = [f"cell_{i}" for i in range(layout.width + 1)]
    schema = ", ".join(
        [*(f"{name} string" for name in ["statistic", *cell_cols]), "sheet int"]
    )
    # An empty field is always null. Set nullValue to an unused sentinel so that a quoted "" stays an empty string.
    raw_df = spark.read.csv(
        path,
        schema,
        multiLine=True,
        lineSep="\n",
        nullValue=uuid.uuid4().hex,
        **VERBATIM_OPTIONS,
    )
    lines_df = raw_df.select(
        "sheet",
        layout.line_no().alias("line_no"),
        "statistic",
        F.array(*cell_cols).alias("cells"),
    )

    sheet_window = Window.partitionBy("sheet")
    n_columns = F.col("n_columns")
    sheet_stats = {
        "n_columns": F.max(F.size(F.array_compact("cells"))).over(sheet_window),
        "present": F.sort_array(F.collect_list("line_no").over(sheet_window)),
    }
    is_valid = (n_columns <= layout.width) & (
        F.col("present") == F.lit(list(range(len(layout.lines))))
    )
    error_message = F.format_string(
        f"sheet %d must have each line once, and {layout.width} columns at most",
        "sheet",
    )
    trimmed_cells = F.when(is_valid, F.slice("cells", 1, n_columns)).otherwise(
        F.raise_error(error_message)
    )
    return (
        lines_df.withColumns(sheet_stats)
        .withColumn("cells", trimmed_cells)
        .select(*lines_df.columns)
    )
