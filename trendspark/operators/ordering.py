"""Running sums and row numbers over groups that are too large for one task.

A window function processes a whole group in one task. Here the rows are first range-partitioned
into slices of roughly equal size. Windows run within each slice, and a summary with one row per
group and slice provides the cumulative offset from the preceding slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendspark.functions.numeric import ColumnOrName
from trendspark.operators.partitioning import summary_window
from trendspark.sources.scratch import materialize

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicedOrder:
    """A sort order within the groups defined by ``keys``, or a global order if ``keys`` is empty."""

    keys: Sequence[str]
    order: Sequence[ColumnOrName]

    def cut(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and add the slice ID that the other methods require.

        Spark resamples the range boundaries every time a plan runs, so the result is
        materialized to give all downstream reads the same boundaries.
        """
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return materialize(
            partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()), "slices"
        )

    def running_sums(
        self, df: DataFrame, counts: Mapping[str, ColumnOrName]
    ) -> DataFrame:
        """Add each count's running sum as ``<name>`` and its group total as ``<name>_total``."""
        preceding_window = self._across_slices.rowsBetween(
            Window.unboundedPreceding, -1
        )
        group_window = self._across_slices.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_window = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        slice_totals = df.groupBy(*self._slice_keys).agg(
            *(F.sum(count).alias(name) for name, count in counts.items())
        )
        offsets = slice_totals.select(
            *self._slice_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in counts
            ),
            *(F.sum(name).over(group_window).alias(f"{name}_total") for name in counts),
        )
        sums = {
            name: F.coalesce(f"_before_{name}", F.lit(0))
            + F.sum(count).over(running_window)
            for name, count in counts.items()
        }
        return (
            df.join(offsets, self._slice_keys)
            .withColumns(sums)
            .drop(*(f"_before_{name}" for name in counts))
        )

    def lead(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the next row's ``column`` as ``output_col``; null on the last row of a group."""
        boundaries = (
            df.withColumn("_place", F.row_number().over(self._within_slice))
            .filter(F.col("_place") == 1)
            .select(
                *self._slice_keys,
                F.lead(column).over(self._across_slices).alias("_opening"),
            )
        )
        is_last_in_slice = F.lead(SLICE_COLUMN).over(self._within_slice).isNull()
        next_value = F.when(is_last_in_slice, F.col("_opening")).otherwise(
            F.lead(column).over(self._within_slice)
        )
        return (
            df.join(boundaries, self._slice_keys)
            .withColumn(output_col, next_value)
            .drop("_opening")
        )

    @property
    def _slice_keys(self) -> list[str]:
        return [*self.keys, SLICE_COLUMN]

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_keys).orderBy(*self.order)

    @property
    def _across_slices(self) -> WindowSpec:
        return summary_window(self.keys, SLICE_COLUMN).orderBy(SLICE_COLUMN)


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Prepend a 1-based global row number in the given sort order as ``output_col``.

    Duplicate rows would all land in one slice, so they are collapsed to one row with a count before sorting.
    """
    global_order = SlicedOrder((), order_by)
    row_counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    running_counts = global_order.running_sums(
        global_order.cut(row_counts), {"_through": "_copies"}
    )
    row_numbers = F.sequence(F.col("_through") - F.col("_copies") + 1, "_through")
    return running_counts.select(F.explode(row_numbers).alias(output_col), *df.columns)
