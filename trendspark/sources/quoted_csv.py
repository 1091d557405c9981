"""Read and write standard quoted CSV with a header, so that strings round-trip exactly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendspark.functions.dates import ISO_DATE

# By default Spark escapes quotes with a backslash and trims fields on write; both alter the text.
VERBATIM_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_CSV_OPTIONS = VERBATIM_OPTIONS | {"header": True, "dateFormat": ISO_DATE}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the DataFrame as CSV files with LF line endings."""
    df.write.csv(path, mode=mode, lineSep="\n", **_CSV_OPTIONS)


def write_by_sheet(
    records_df: DataFrame,
    widths_df: DataFrame,
    sort_col: str,
    path: str,
    **options: str,
) -> None:
    """Overwrite ``path`` with one file of ``fields`` per ``sheet=<n>`` partition, sorted by ``sort_col``.

    A write has a fixed column count, so each distinct width in ``widths_df`` needs its own. Only the last sheet can
    be narrower, so there are at most two writes.
    """
    distinct_widths = [width for (width,) in widths_df.distinct().collect()] or [1]
    for width in distinct_widths:
        field_exprs = (f"fields[{i}] AS field_{i}" for i in range(width))
        (
            records_df.filter(F.size("fields") == width)
            .repartition("sheet")
            .sortWithinPartitions("sheet", sort_col)
            .selectExpr("sheet", *field_exprs)
            .write.partitionBy("sheet")
            .option("partitionOverwriteMode", "static")
            .mode("overwrite" if width == distinct_widths[0] else "append")
            .csv(path, lineSep="\n", **VERBATIM_OPTIONS, **options)
        )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    line_ending: str | None = None,
) -> DataFrame:
    """Read CSV files, mapping columns to the schema by position. Quoted fields may span lines.

    By default each file's line ending is detected, and line breaks inside fields are normalized
    to LF. Pass ``line_ending`` to preserve carriage returns inside fields.
    """
    # An empty field is always null. Set nullValue to an unused sentinel so that a quoted "" stays an empty string.
    null_sentinel = uuid.uuid4().hex
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        lineSep=line_ending,
        nullValue=null_sentinel,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
