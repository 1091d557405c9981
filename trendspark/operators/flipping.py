"""Transpose a typed report to one line per statistic and one column per report row, and back.

A transposed column mixes codes, dates and numbers, so cells are strings. Every type is formatted so that it
round-trips exactly through a cast. As with the wide panel, sheets of bounded width keep each line small.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions.numeric import floor_divide
from trendspark.operators.sheets import SHEET_WIDTH


class LineSpec(NamedTuple):
    """A transposed line's ``title``, its source ``column`` in the report and that column's SQL ``type``."""

    title: str
    column: str
    type: str


@dataclass(frozen=True)
class SheetLayout:
    """The ordered ``lines`` and maximum column count of each sheet. The first line is never null."""

    lines: tuple[LineSpec, ...]
    width: int = SHEET_WIDTH

    def __post_init__(self):
        if self.width < 1:
            raise ValueError("a sheet needs at least one column")

    def line_no(self) -> Column:
        """Return the zero-based index of a row's ``statistic`` in ``lines``."""
        return (
            F.array_position(
                F.lit([line.title for line in self.lines]), F.col("statistic")
            )
            - 1
        ).cast("int")

    def flip(self, report: DataFrame) -> DataFrame:
        """Transpose a report with a 1-based ``row_no`` into ``sheet``, ``line_no``, ``statistic`` and ``cells``."""
        row_idx = F.col("row_no") - 1
        string_cols = (
            F.col(line.column).cast("string").alias(line.title) for line in self.lines
        )
        sheet_rows = report.select(
            floor_divide(row_idx, self.width).cast("int").alias("sheet"),
            "row_no",
            *string_cols,
        )
        # Repartition before unpivoting to shuffle one record per report row instead of one per cell.
        cells = sheet_rows.repartition("sheet").unpivot(
            ["sheet", "row_no"], None, "statistic", "cell"
        )
        sorted_cells = F.sort_array(F.collect_list(F.struct("row_no", "cell")))[
            "cell"
        ].alias("cells")
        lines = cells.groupBy("sheet", "statistic").agg(sorted_cells)
        return lines.select(
            "sheet", self.line_no().alias("line_no"), "statistic", "cells"
        )

    def restore(self, lines: DataFrame) -> DataFrame:
        """Invert :meth:`flip`. A cell that cannot be cast to its line's type raises instead of becoming null."""
        cells = lines.select(
            "sheet", "line_no", F.posexplode("cells").alias("place", "cell")
        )
        row_no = (
            F.col("sheet").cast("bigint") * self.width + F.col("place") + 1
        ).alias("row_no")
        pivoted = (
            cells.groupBy(row_no)
            .pivot("line_no", list(range(len(self.lines))))
            .agg(F.first("cell"))
        )
        typed_cols = (
            _cast_cell(F.col(str(i)), line).alias(line.column)
            for i, line in enumerate(self.lines)
        )
        return pivoted.select("row_no", *typed_cols)

    def by_kind(self, lines: DataFrame) -> DataFrame:
        """Replace ``cells`` with ``numbers`` for lines of doubles, else ``texts``; the unused column is null."""
        is_numeric = F.col("statistic").isin(
            [line.title for line in self.lines if line.type == "double"]
        )
        typed_cols = {
            "texts": F.when(~is_numeric, F.col("cells")),
            "numbers": F.when(is_numeric, F.col("cells")).cast("array<double>"),
        }
        return lines.withColumns(typed_cols).drop("cells")


def _cast_cell(cell: Column, line: LineSpec) -> Column:
    value = cell.try_cast(line.type)
    error_message = F.concat(F.lit(f"{line.title} must be {line.type}, not "), cell)
    return F.when(
        cell.isNotNull() & value.isNull(), F.raise_error(error_message)
    ).otherwise(value)
