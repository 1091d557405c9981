"""Rolling sums, means and standard deviations at a cost independent of the window width.

Spark re-aggregates a sliding frame for every row, which is 252 updates per row for a
one-year window. Differences of running sums are cheap but suffer catastrophic cancellation
where a series is nearly constant. Instead, the time index is split into blocks as long as the
window. Every window is then the tail of one block plus the head of the next, both plain
running aggregates, and their moments are merged without subtracting any row's contribution.

This module represents missing values as NaN: unlike null, it is not skipped by aggregates and
needs no null check on each of the many terms. Expressions are built as SQL strings because
every operation on a ``Column`` is a call into the JVM.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendspark.functions.numeric import floor_divide
from trendspark.operators.series import ASSET_SERIES, OBSERVATION_CLOCK, Clock, Series

# Maximum number of equal subwindows to merge into a wider window; beyond this, blocks are used.
_MAX_SUBWINDOWS = 4

_NAN_SQL = "double('NaN')"


class _Moments(NamedTuple):
    """SQL expressions for the mean and population variance of a set of rows."""

    mean: str
    variance: str


def with_rolling_moments(
    df: DataFrame,
    columns: Sequence[str],
    widths: Iterable[int],
    clock: Clock = OBSERVATION_CLOCK,
    series: Series = ASSET_SERIES,
) -> DataFrame:
    """Add the rolling mean and variance over the last ``width`` time steps, for every column and width.

    Read the results with :func:`rolling_mean`, :func:`rolling_sum` and :func:`rolling_std`. These
    are null unless the series has a value at every time step in the window.
    """
    row_moments = {
        _moment_columns(name, 1): _Moments(_null_to_nan(name), "0D") for name in columns
    }
    df = _select_with_exprs(df, df.columns, row_moments)
    # A width's depth is the number of merge passes it needs; widths of equal depth share a pass.
    depths = {1: 0}
    passes: dict[int, dict[int, int]] = {}
    for width in sorted(set(widths)):
        if width < 2:
            raise ValueError(f"a rolling window needs at least two ticks, not {width}")
        sub_width = max(candidate for candidate in depths if width % candidate == 0)
        if width > sub_width * _MAX_SUBWINDOWS:
            df = _with_moments_from_blocks(df, columns, width, clock.tick, series)
            depths[width] = 0
        else:
            depths[width] = depths[sub_width] + 1
            passes.setdefault(depths[width], {})[width] = sub_width
    for depth in sorted(passes):
        df = _with_moments_from_subwindows(
            df, columns, passes[depth], clock.tick, series
        )
    return df


def rolling_mean(column: str, width: int) -> Column:
    """Return the rolling mean from precomputed moments."""
    return F.nanvl(_moment_columns(column, width).mean, F.lit(None))


def rolling_sum(column: str, width: int) -> Column:
    """Return the rolling sum from precomputed moments."""
    return rolling_mean(column, width) * width


def rolling_std(column: str, width: int) -> Column:
    """Return the rolling sample standard deviation from precomputed moments; exactly 0 for a constant window."""
    return F.sqrt(
        F.nanvl(_moment_columns(column, width).variance, F.lit(None))
        * (width / (width - 1))
    )


def _with_moments_from_blocks(
    df: DataFrame, columns: Sequence[str], width: int, index_column: str, series: Series
) -> DataFrame:
    block_window = Window.partitionBy(*series.keys, "_block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    # Equivalent to ordering by the index alone, but lets Spark reuse the sort for the head aggregates.
    series_window = Window.partitionBy(*series.keys).orderBy("_block", index_column)

    blocks_df = df.withColumn("_block", floor_divide(index_column, width))
    blocks_df = _with_running_moments(
        blocks_df, columns, "tail", block_window.orderBy(F.desc(index_column))
    )
    blocks_df = _with_running_moments(
        blocks_df, columns, "head", block_window.orderBy(index_column)
    )
    tail_lags = [(_moment_columns(name, "tail"), width - 1) for name in columns]
    blocks_df = _with_lags(
        blocks_df, tail_lags, index_column, [width - 1], series_window
    )

    tail_weight = f"(({width - 1} - {index_column} % {width}) * {1 / width}D)"
    merged = {}
    for name in columns:
        tail = _lagged_moment_columns(_moment_columns(name, "tail"), width - 1)
        moments = _merge_moments(_moment_columns(name, "head"), [tail], tail_weight)
        merged[_moment_columns(name, width)] = _mask_incomplete_windows(
            moments, index_column, width - 1
        )
    return _select_with_exprs(blocks_df, df.columns, merged)


def _with_moments_from_subwindows(
    df: DataFrame,
    columns: Sequence[str],
    sub_widths: Mapping[int, int],
    index_column: str,
    series: Series,
) -> DataFrame:
    """Merge adjacent precomputed subwindows, using one pass for all widths instead of three per width."""
    lags, max_offsets, merged = [], [], {}
    for width, sub_width in sub_widths.items():
        offsets = range(sub_width, width, sub_width)
        max_offsets.append(offsets[-1])
        for name in columns:
            sub_moments = _moment_columns(name, sub_width)
            lags += [(sub_moments, offset) for offset in offsets]
            moments = _merge_moments(
                sub_moments,
                [_lagged_moment_columns(sub_moments, offset) for offset in offsets],
                f"{sub_width / width}D",
            )
            merged[_moment_columns(name, width)] = _mask_incomplete_windows(
                moments, index_column, offsets[-1]
            )
    return _select_with_exprs(
        _with_lags(df, lags, index_column, max_offsets, series.ordered),
        df.columns,
        merged,
    )


def _with_running_moments(
    df: DataFrame, columns: Sequence[str], suffix: str, window: WindowSpec
) -> DataFrame:
    aggregates, corrected = {}, {}
    for name in columns:
        mean, variance = output_names = _moment_columns(name, suffix)
        value = F.expr(_null_to_nan(name))
        aggregates |= {
            mean: F.avg(value).over(window),
            variance: F.var_pop(value).over(window),
        }
        # Averaging equal values can introduce rounding error, which would give a nonzero variance after merging.
        corrected[output_names] = _Moments(
            _null_to_nan(f"if({variance} = 0, {name}, {mean})"), _null_to_nan(variance)
        )
    return _select_with_exprs(df.withColumns(aggregates), df.columns, corrected)


def _merge_moments(
    current: _Moments, others: Sequence[_Moments], weight: str
) -> _Moments:
    """Merge the moments of disjoint row sets; ``weight`` is the fraction of rows in each of ``others``."""
    deltas = [f"({other.mean} - {current.mean})" for other in others]
    shift = f"({weight} * ({' + '.join(deltas)}))"
    second_moments = " + ".join(
        f"{other.variance} + {delta} * {delta}" for other, delta in zip(others, deltas)
    )
    return _Moments(
        f"{current.mean} + {shift}",
        f"(1 - {len(others)} * {weight}) * {current.variance} + {weight} * ({second_moments}) - {shift} * {shift}",
    )


def _mask_incomplete_windows(
    moments: _Moments, index_column: str, offset: int
) -> _Moments:
    is_contiguous = f"{_lag_name(index_column, offset)} = {index_column} - {offset}"
    return _Moments(
        *(f"if({is_contiguous}, {moment}, {_NAN_SQL})" for moment in moments)
    )


def _moment_columns(column: str, suffix: str | int) -> _Moments:
    return _Moments(f"_mean_{column}_{suffix}", f"_variance_{column}_{suffix}")


def _lagged_moment_columns(names: _Moments, offset: int) -> _Moments:
    return _Moments(*(_lag_name(name, offset) for name in names))


def _lag_name(column: str, offset: int) -> str:
    return f"{column}_lag{offset}"


def _with_lags(
    df: DataFrame,
    moment_lags: Iterable[tuple[_Moments, int]],
    index_column: str,
    index_offsets: Iterable[int],
    window: WindowSpec,
) -> DataFrame:
    lag_defaults = {
        (name, offset): math.nan for names, offset in moment_lags for name in names
    }
    lag_defaults |= {(index_column, offset): None for offset in index_offsets}
    lag_columns = {
        _lag_name(*lag): F.lag(*lag, default).over(window)
        for lag, default in lag_defaults.items()
    }
    return df.withColumns(lag_columns)


def _null_to_nan(expr: str) -> str:
    return f"coalesce({expr}, {_NAN_SQL})"


def _select_with_exprs(
    df: DataFrame, columns: Sequence[str], moment_exprs: Mapping[_Moments, _Moments]
) -> DataFrame:
    aliased_exprs = (
        f"{expr} AS {name}"
        for names, moments in moment_exprs.items()
        for name, expr in zip(names, moments)
    )
    return df.selectExpr(*(f"`{name}`" for name in columns), *aliased_exprs)
