"""Signal series as input for recurrent models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions.numeric import finite_or_null, floor_divide
from trendspark.operators.series import OBSERVATION_CLOCK, Series, with_row_clock

# Forecast lookback length: a quarter of a trading year.
WINDOW_STEPS = 63

SPLIT_SERIES = Series(("asset", "split"))


def deduplicate_signals(signals_df: DataFrame) -> DataFrame:
    """Replace non-finite values with null and drop duplicate rows from the exported signals."""
    return signals_df.withColumn(
        "signal_value", finite_or_null("signal_value")
    ).distinct()


def get_valid_signals(signals_df: DataFrame) -> DataFrame:
    """Return the deduplicated signals that have a finite value."""
    return deduplicate_signals(signals_df).filter(F.isnotnull("signal_value"))


def build_sequence_windows(
    df: DataFrame, column: str, series: Series = SPLIT_SERIES, steps: int = WINDOW_STEPS
) -> DataFrame:
    """Return rows with a full lookback: the previous ``steps`` values as ``seq``, the current one as ``target``."""
    lookback_values = F.collect_list(column).over(
        series.ordered.rowsBetween(-steps, -1)
    )
    return (
        df.withColumns({"seq": lookback_values, "target": F.col(column)})
        .filter(F.size("seq") == steps)
        .drop(column)
    )


def collect_ordered_arrays(
    df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, Column],
    time_column: str = "trade_date",
) -> DataFrame:
    """Return one row per group, with ``dates`` and each of ``columns`` collected into time-ordered arrays.

    A group must not span more than one series, so that array size is bounded by the calendar.
    """
    entry = F.struct(
        F.col(time_column).alias("dates"),
        *(value.alias(name) for name, value in columns.items()),
    )
    collected_df = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return collected_df.select(
        *keys, *(f"entries.{name}" for name in ["dates", *columns])
    )


def build_sequence_segments(
    df: DataFrame,
    channels: Column,
    series: Series,
    steps: int = WINDOW_STEPS,
    windows_per_segment: int = 64,
) -> DataFrame:
    """Build the windows of :func:`build_sequence_windows` in compact form, for vectors of ``channels``.

    Adjacent windows share all but one value, so a segment stores up to ``windows_per_segment``
    targets plus only the ``steps`` rows before the first, and the model slides over it. With
    the defaults, each value is stored twice instead of 64 times. ``values`` holds the segment
    flattened in row-major order; ``dates`` holds the target dates.
    """
    row_index = F.col(OBSERVATION_CLOCK.tick)
    first_segment = floor_divide(
        F.greatest(row_index - steps, F.lit(0)), windows_per_segment
    )
    segmented_df = with_row_clock(df, series).withColumn(
        "segment",
        F.explode(
            F.sequence(first_segment, floor_divide(row_index, windows_per_segment))
        ),
    )
    keys = [*series.keys, "segment"]
    return (
        collect_ordered_arrays(segmented_df, keys, {"values": channels}, series.time)
        .filter(F.size("dates") > steps)
        .select(
            *keys,
            F.slice("dates", steps + 1, windows_per_segment).alias("dates"),
            F.flatten("values").alias("values"),
        )
    )
