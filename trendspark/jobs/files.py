"""Jobs that load, validate, backtest and export CSV files.

Wide-file jobs accept a DataFrame of lines or a folder. Incremental jobs process each file once; if a processed file
changes, they warn and list it in ``changed_files``. For folders, they detect changes by size and modification time
and read only new files. To reload changed files instead, see :mod:`trendspark.jobs.growing_folder`.
"""

import warnings
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.jobs.running import (
    DEFAULT_NUM_COMMITS,
    changed_keys,
    process_new_keys,
    run_concurrently,
    write_tables,
)
from trendspark.operators import assets, backtests, panel, sheets
from trendspark.operators.signals import STANDARD_RULE, TrendRule
from trendspark.sources import wide_csv
from trendspark.sources.batches import BatchStore, BatchTable
from trendspark.sources.outputs import Outputs, ensure_settings_unchanged
from trendspark.sources.quoted_csv import read_csv
from trendspark.sources.scratch import materialize
from trendspark.sources.tables import ASSET_LIST, DAILY_RETURNS, SPLIT_SIGNALS

FILE_PANEL = BatchTable("panel")
REJECTED_LINES = BatchTable("quarantine")
FILE_PORTFOLIOS = BatchTable("portfolio_returns")
FILE_REPORT = BatchTable("report")


def load_panel(
    lines: DataFrame, output: str, commits: int = DEFAULT_NUM_COMMITS
) -> DataFrame:
    """Append new files to the long-format ``panel`` and write rejected lines to ``quarantine``."""
    store = BatchStore(lines.sparkSession, output)
    _process_new_files(store, lines, partial(_load, store), commits)
    return store.read(FILE_PANEL)


def load_panel_folder(
    spark: SparkSession, folder: str, output: str, commits: int = DEFAULT_NUM_COMMITS
) -> DataFrame:
    """Load a folder of wide CSV return files into one long-format table, skipping files already loaded."""
    store = BatchStore(spark, output)
    _process_folder(store, folder, partial(_load, store), commits)
    return store.read(FILE_PANEL)


def validate_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write every invalid line and its failure reason to ``quarantine``."""
    return Outputs(lines.sparkSession, output).write(
        "quarantine", wide_csv.find_invalid_lines(lines)
    )


def validate_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """List every invalid line in a folder of wide CSV return files."""
    return validate_lines(wide_csv.read_lines(spark, folder), output)


def backtest_files(
    lines: DataFrame,
    output: str,
    commits: int = DEFAULT_NUM_COMMITS,
    rule: TrendRule = STANDARD_RULE,
) -> DataFrame:
    """Backtest each unprocessed file as a separate asset universe and return the ``report``.

    The trend accumulates over a file's columns and positions are sized on the same day.
    """
    store = BatchStore(lines.sparkSession, output)
    ensure_settings_unchanged(store.spark, output, rule)
    _process_new_files(
        store, lines, partial(_write_backtest_batch, store, rule), commits
    )
    return store.read(FILE_REPORT)


def backtest_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    commits: int = DEFAULT_NUM_COMMITS,
    rule: TrendRule = STANDARD_RULE,
) -> DataFrame:
    """Backtest each wide CSV return file in a folder, skipping files already processed."""
    store = BatchStore(spark, output)
    ensure_settings_unchanged(spark, output, rule)
    _process_folder(store, folder, partial(_write_backtest_batch, store, rule), commits)
    return store.read(FILE_REPORT)


def import_returns(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Convert wide CSV return files into a ``daily_returns`` table that all other jobs can read."""
    feed_df = _import_values(spark, folder, output).select(
        F.monotonically_increasing_id().alias("record_id"),
        "*",
        F.col("trade_date").cast("timestamp_ntz").alias("received_at"),
    )
    return Outputs(spark, output).write(DAILY_RETURNS.name, feed_df)


def import_signals(
    spark: SparkSession, folder: str, split: str, output: str
) -> DataFrame:
    """Convert wide CSV signal files into a ``split_signals`` table for the forecasting study."""
    signals_df = _import_values(spark, folder, output).select(
        *panel.DAY_KEY, F.lit(split).alias("split"), F.col("ret").alias("signal_value")
    )
    return Outputs(spark, output).write(SPLIT_SIGNALS.name, signals_df)


def load_assets(
    spark: SparkSession, csv_path: str, output: str, line_ending: str | None = None
) -> DataFrame:
    """Load asset codes, classes and descriptions from CSV into the ``assets`` dimension table.

    Rows without a code are written to ``quarantine``.
    """
    outputs = Outputs(spark, output)
    listings_df = assets.blank_to_null(
        read_csv(spark, csv_path, ASSET_LIST.schema, line_ending)
    )
    dimension_df, _ = run_concurrently(
        spark,
        lambda: outputs.write("assets", assets.build_asset_dimension(listings_df)),
        lambda: outputs.write("quarantine", listings_df.filter(F.isnull("asset"))),
    )
    return dimension_df


def export_sheets(
    spark: SparkSession, returns: str, output: str, width: int = sheets.SHEET_WIDTH
) -> DataFrame:
    """Export the observations as wide CSV files under ``sheets``, with ``width`` assets per file."""
    observations_df = panel.observations(DAILY_RETURNS.read(spark, returns))
    headers = sheets.build_sheet_headers(observations_df, width)
    wide_df = materialize(
        sheets.to_wide(observations_df, "ret", headers, width), "wide"
    )
    wide_csv.write_sheets(wide_df, headers, Outputs(spark, output).path("sheets"))
    return wide_df.withColumnRenamed("cells", "rets")


def _load(store: BatchStore, lines: DataFrame, batch: int) -> None:
    tables = {
        FILE_PANEL: wide_csv.parse_panel(lines),
        REJECTED_LINES: wide_csv.find_rejected_lines(lines),
    }
    write_tables(store, batch, tables)


def _write_backtest_batch(
    store: BatchStore, rule: TrendRule, lines: DataFrame, batch: int
) -> None:
    tables = {
        FILE_PORTFOLIOS: backtests.build_file_portfolios(
            wide_csv.parse_panel(lines), rule
        ),
        REJECTED_LINES: wide_csv.find_rejected_lines(lines),
    }
    portfolios_df, _ = write_tables(store, batch, tables)
    store.write(FILE_REPORT, batch, backtests.build_file_report(portfolios_df))


def _process_folder(
    store: BatchStore,
    folder: str,
    write_batch: Callable[[DataFrame, int], object],
    commits: int,
) -> None:
    """Batch the file listing rather than the lines, so each batch reads only its own files and no data is copied."""

    def read_and_write(files_df: DataFrame, batch: int) -> None:
        write_batch(wide_csv.read_lines(store.spark, folder, only=files_df), batch)

    _process_new_files(
        store, wide_csv.list_files(store.spark, folder), read_and_write, commits
    )


def _process_new_files(
    store: BatchStore,
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    commits: int,
) -> None:
    if store.next_batch():
        outputs = Outputs(store.spark, store.root)
        if n_changed := outputs.write(
            "changed_files", changed_keys(store, df, "file_id")
        ).count():
            path = outputs.path("changed_files")
            warnings.warn(
                f"{n_changed} finished file(s) changed and are not taken again; see {path}",
                stacklevel=3,
            )
    process_new_keys(store, df, "file_id", write_batch, commits)


def _import_values(spark: SparkSession, folder: str, output: str) -> DataFrame:
    lines = wide_csv.read_lines(spark, folder)
    validate_lines(lines, output)
    return panel.deduplicate_archive(wide_csv.parse_panel(lines))
