"""Long-format time series and basic window operations on them.

Every window in this package is partitioned by series. A series has at most one row per date,
so its length is bounded by the calendar however skewed the raw feed is. Data volume and
parallelism both scale with the number of series.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendspark.functions.numeric import ColumnOrName, as_column


@dataclass(frozen=True)
class Series:
    """The partition keys of a series and its ordering column, which is unique within the series."""

    keys: tuple[str, ...]
    time: str = "trade_date"

    @property
    def ordered(self) -> WindowSpec:
        """Time-ordered window over the series, for ``lag``, ``lead`` and ``row_number``."""
        return Window.partitionBy(*self.keys).orderBy(self.time)

    @property
    def running(self) -> WindowSpec:
        """Window from the start of the series through the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def whole(self) -> WindowSpec:
        """Window over the entire series, sorted so that it shares a pass with ``ordered`` and ``running``."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )


@dataclass(frozen=True)
class Clock:
    """Column names for a time index: ``tick`` holds a row's zero-based index and ``last`` the maximum index."""

    tick: str
    last: str


ASSET_SERIES = Series(("asset",))

# Increments once per row of the series, so the index has no gaps.
OBSERVATION_CLOCK = Clock("obs_idx", "obs_last")
# Increments on every trading date, so a gap decays exponential weights and makes rolling windows null.
CALENDAR_CLOCK = Clock("cal_idx", "cal_last")


def row_clock_columns(
    series: Series = ASSET_SERIES, clock: Clock = OBSERVATION_CLOCK
) -> dict[str, Column]:
    """Return expressions for the zero-based row index and the last index of each series."""
    return {
        clock.tick: F.row_number().over(series.ordered) - 1,
        clock.last: F.count(F.lit(1)).over(series.whole) - 1,
    }


def with_row_clock(
    df: DataFrame, series: Series = ASSET_SERIES, clock: Clock = OBSERVATION_CLOCK
) -> DataFrame:
    """Add the index columns from :func:`row_clock_columns`."""
    return df.withColumns(row_clock_columns(series, clock))


def cumulative_growth(ret: ColumnOrName, series: Series = ASSET_SERIES) -> Column:
    """Return the running product of ``1 + ret``, skipping nulls. It is null before the first return."""
    return F.product(1 + as_column(ret)).over(series.running)


def pct_change(value: ColumnOrName, series: Series = ASSET_SERIES) -> Column:
    """Return the relative change from the previous row; null on the first row and after a zero."""
    return F.try_divide(value, F.lag(value).over(series.ordered)) - 1


def last_non_null(value: ColumnOrName, series: Series = ASSET_SERIES) -> Column:
    """Return the last non-null value through the current row; leading nulls stay null."""
    return F.last(value, ignorenulls=True).over(series.running)


def forward_fill(
    df: DataFrame, columns: Sequence[str], series: Series = ASSET_SERIES
) -> DataFrame:
    """Fill nulls in each column with that column's last non-null value."""
    return df.withColumns({name: last_non_null(name, series) for name in columns})


def slice_rows(
    df: DataFrame,
    series: Series = ASSET_SERIES,
    offset: int = 0,
    tail: int | None = None,
) -> DataFrame:
    """Skip the first ``offset`` rows of each series, then keep only the last ``tail`` rows if given."""
    if offset:
        df = df.withColumn("_place", F.row_number().over(series.ordered))
        df = df.filter(F.col("_place") > offset)
    if tail is not None:
        descending_window = Window.partitionBy(*series.keys).orderBy(
            F.desc(series.time)
        )
        df = df.withColumn("_place", F.row_number().over(descending_window))
        df = df.filter(F.col("_place") <= tail)
    return df.drop("_place")
