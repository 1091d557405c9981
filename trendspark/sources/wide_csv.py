"""Wide CSV files: a date column followed by one column per asset. Each file has its own header.

Spark's CSV reader requires one schema for all files and cannot report which line was malformed.
These files are therefore processed as a DataFrame of lines with ``file_id``, ``line_no`` (0 is
the header) and ``line_text``. Fields are comma-separated and never quoted.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendspark.functions.dates import format_date, parse_date
from trendspark.functions.text import parse_decimal
from trendspark.operators.partitioning import salted_join
from trendspark.sources import filesystem
from trendspark.sources.quoted_csv import write_by_sheet

DATE_HEADER = "Date"

_LINE_KEY = ["file_id", "line_no"]
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def list_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``file_id``, ``n_bytes`` and ``modified`` time of non-empty files without opening them."""
    files_df = spark.read.load(input_dir, format="binaryFile", recursiveFileLookup=True)
    metadata_cols = F.col("length").alias("n_bytes"), F.col("modificationTime").alias(
        "modified"
    )
    return files_df.select(_file_id(spark, input_dir), *metadata_cols)


def read_lines(
    spark: SparkSession, input_dir: str, only: DataFrame | None = None
) -> DataFrame:
    """Read the files under ``input_dir`` as numbered lines, using each file's relative path as its ``file_id``.

    A large file is read in multiple splits. Lines are numbered within each split and offset by
    the line counts of the preceding splits, so no task needs to read a whole file.

    Pass a subset of :func:`list_files` as ``only`` to open just those files. Their names are collected to the
    driver, as they are for any Spark file scan.
    """
    split_key = ["file_id", "split_start"]
    paths = [input_dir]
    if only is not None:
        names = only.select("file_id").toArrow()["file_id"].to_pylist()
        names = [_GLOB_CHARACTER.sub(r"\\\g<0>", name) for name in names]
        # If input_dir is a glob pattern or a single file, file_id is already a full URI.
        paths = [
            name if ":/" in name else filesystem.join_path(input_dir, name)
            for name in names
        ]
    text_df = spark.read.text(paths, recursiveFileLookup=True).select(
        _file_id(spark, input_dir),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    cumulative_window = Window.partitionBy("file_id").orderBy("split_start")
    offsets_df = (
        text_df.groupBy(*split_key)
        .count()
        .select(
            *split_key,
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("offset")
        )
    )
    index_in_split = (
        F.row_number().over(Window.partitionBy(*split_key).orderBy("read_order")) - 1
    )
    return text_df.join(offsets_df, split_key).select(
        "file_id", (F.col("offset") + index_in_split).alias("line_no"), "line_text"
    )


def parse_panel(lines_df: DataFrame) -> DataFrame:
    """Unpivot accepted lines to one row per line and asset column. ``ret`` is null for non-numeric cells.

    ``asset_ord`` is the zero-based asset column index, which distinguishes duplicate asset codes in a header.
    """
    cells_df = _get_latest_valid_lines(lines_df).select(
        "file_id",
        "trade_date",
        F.posexplode(F.arrays_zip("assets", "cells")).alias("asset_ord", "column"),
    )
    return cells_df.select(
        "file_id",
        "asset_ord",
        "trade_date",
        F.col("column.assets").alias("asset"),
        parse_decimal("column.cells").alias("ret"),
    )


def find_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that :func:`parse_panel` drops, each with the first matching rejection reason."""
    rejected_df = _parse_data_lines(lines_df).join(
        _get_latest_valid_lines(lines_df), _LINE_KEY, "left_anti"
    )
    header_widths_df = _parse_headers(lines_df).select(
        "file_id", F.col("n_fields").alias("header_fields")
    )
    reason = (
        F.when(F.isnull("header_fields"), "no_header")
        .when(F.col("n_fields") != F.col("header_fields"), "field_count")
        .when(F.isnull("trade_date"), "bad_date")
        .otherwise("superseded")
    )
    return salted_join(
        rejected_df, header_widths_df, ["file_id"], spread_by=["line_no"], how="left"
    ).select(*_LINE_KEY, reason.alias("reason"), "line_text")


def find_invalid_lines(lines_df: DataFrame) -> DataFrame:
    """Return rejected lines, plus accepted lines with a non-blank, non-numeric cell (reason ``bad_cell``)."""
    has_bad_cell = F.exists(
        "cells", lambda cell: (F.trim(cell) != "") & parse_decimal(cell).isNull()
    )
    bad_cell_df = _get_latest_valid_lines(lines_df).filter(has_bad_cell)
    return find_rejected_lines(lines_df).unionByName(
        bad_cell_df.select(*_LINE_KEY, F.lit("bad_cell").alias("reason"), "line_text")
    )


def write_sheets(sheets_df: DataFrame, headers_df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one file per ``sheet=<n>`` partition, sorted by ascending date.

    ``sheets_df`` has ``sheet``, ``trade_date`` and ``cells``; ``headers_df`` has each sheet's ``assets``.
    """
    header_fields = F.array_prepend("assets", DATE_HEADER).alias("fields")
    data_fields = F.array_prepend(
        F.col("cells").cast("array<string>"), format_date("trade_date")
    ).alias("fields")
    lines_df = headers_df.select("sheet", header_fields).unionByName(
        sheets_df.select("sheet", "trade_date", data_fields), allowMissingColumns=True
    )
    write_by_sheet(
        lines_df,
        headers_df.select(F.size("assets") + 1),
        "trade_date",
        path,
        emptyValue="",
    )


def _file_id(spark: SparkSession, input_dir: str) -> Column:
    file_uri = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return F.replace(
        file_uri, F.lit(filesystem.qualify_path(spark, input_dir) + "/")
    ).alias("file_id")


def _field_count() -> Column:
    return F.expr("octet_length(line_text) - octet_length(replace(line_text, ',')) + 1")


def _value_fields() -> Column:
    return F.slice(F.split("line_text", ","), 2, F.col("n_fields") - 1)


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    return (
        lines_df.filter(F.col("line_no") == 0)
        .withColumn("n_fields", _field_count())
        .select("file_id", "n_fields", _value_fields().alias("assets"))
    )


def _parse_data_lines(lines_df: DataFrame) -> DataFrame:
    trade_date = parse_date(F.substring_index("line_text", ",", 1))
    return lines_df.filter(F.col("line_no") != 0).withColumns(
        {"n_fields": _field_count(), "trade_date": trade_date}
    )


def _get_latest_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the last line per file and date among lines whose field count matches the header.

    Dates are deduplicated before joining to the headers, so each join key has
    at most one line per date regardless of file size.
    """
    deduplicated_df = (
        _parse_data_lines(lines_df)
        .filter(F.isnotnull("trade_date"))
        .groupBy("file_id", "n_fields", "trade_date")
        .agg(
            F.max("line_no").alias("line_no"),
            F.max_by("line_text", "line_no").alias("line_text"),
        )
    )
    return deduplicated_df.join(
        _parse_headers(lines_df), ["file_id", "n_fields"]
    ).withColumn("cells", _value_fields())
