"""Train/test splits, walk-forward folds and feature scaling without look-ahead bias."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions.numeric import floor_divide
from trendspark.functions.trading import UP
from trendspark.operators.calendar import trading_calendar
from trendspark.operators.series import (
    ASSET_SERIES,
    CALENDAR_CLOCK,
    Clock,
    with_row_clock,
)

TRAIN = "train"
TEST = "test"

TRAIN_FRACTION = Fraction(9, 10)
N_FOLDS = 8

_ROW_CLOCK = Clock("row_no", "last_row_no")


def with_asset_split(
    df: DataFrame, train_fraction: Fraction = TRAIN_FRACTION, n_folds: int = N_FOLDS
) -> DataFrame:
    """Number each asset's rows from 0 to ``last_row_no`` and add ``asset_split`` and ``asset_block``.

    Walk-forward fold ``f`` validates on block ``f`` and trains on all earlier blocks, starting at -1.
    The block is null for test rows and for assets with too few rows to form the folds.
    """
    split, block = _assign_split_and_block(_ROW_CLOCK, train_fraction, n_folds)
    return (
        with_row_clock(df, ASSET_SERIES, _ROW_CLOCK)
        .withColumns({"asset_split": split, "asset_block": block})
        .withColumn("row_no", F.col("row_no").cast("bigint"))
    )


def with_pooled_split(
    df: DataFrame, train_fraction: Fraction = TRAIN_FRACTION, n_folds: int = N_FOLDS
) -> DataFrame:
    """Add ``pooled_split`` and ``pooled_block``, splitting all assets on the same dates.

    Blocks are assigned as in :func:`with_asset_split`, but over distinct dates. ``df`` is
    read twice, so materialize it first if it is expensive to compute.
    """
    return df.join(
        F.broadcast(split_pooled_dates(df, train_fraction, n_folds)), "trade_date"
    )


def split_pooled_dates(
    df: DataFrame, train_fraction: Fraction = TRAIN_FRACTION, n_folds: int = N_FOLDS
) -> DataFrame:
    """Return each distinct date with its ``pooled_split`` and ``pooled_block``."""
    split, block = _assign_split_and_block(CALENDAR_CLOCK, train_fraction, n_folds)
    return trading_calendar(df).select(
        "trade_date", split.alias("pooled_split"), block.alias("pooled_block")
    )


def summarize_folds(split_df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Return the row count, ``UP`` label count and date range per asset, fold and role."""
    block_stats_df = (
        split_df.filter(F.isnotnull("asset_block"))
        .groupBy("asset", "asset_block")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("label") == UP).alias("n_up"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )
    folds = F.sequence(F.greatest("asset_block", F.lit(0)), F.lit(n_folds - 1))
    role = F.when(F.col("fold") == F.col("asset_block"), "validate").otherwise(TRAIN)
    return (
        block_stats_df.withColumn("fold", F.explode(folds))
        .groupBy("asset", "fold", role.alias("role"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_up").alias("n_up"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def standardize(split_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add z-scores fitted on each asset's training rows; ``columns`` maps input names to output names.

    A column that is constant in training gets scale 1. Assets without training rows are dropped.
    """
    is_train = F.col("asset_split") == TRAIN
    z_scores = {}
    for name, output_name in columns.items():
        train_value = F.when(is_train, F.col(name))
        has_variance = F.min(train_value).over(ASSET_SERIES.whole) < F.max(
            train_value
        ).over(ASSET_SERIES.whole)
        scale = F.when(
            has_variance, F.stddev_pop(train_value).over(ASSET_SERIES.whole)
        ).otherwise(1.0)
        z_scores[output_name] = (
            F.col(name) - F.avg(train_value).over(ASSET_SERIES.whole)
        ) / scale
    return (
        split_df.withColumns(
            z_scores | {"_has_train": F.bool_or(is_train).over(ASSET_SERIES.whole)}
        )
        .filter("_has_train")
        .drop("_has_train")
    )


def _assign_split_and_block(
    clock: Clock, train_fraction: Fraction, n_folds: int
) -> tuple[Column, Column]:
    """Return the split and block expressions.

    Equal-sized validation blocks are aligned to the end of the training set; earlier rows go to block -1.
    """
    train_fraction = Fraction(train_fraction).limit_denominator()
    index = F.col(clock.tick)
    count = F.col(clock.last).cast("bigint") + 1
    n_train = floor_divide(count * train_fraction.numerator, train_fraction.denominator)
    block_size = floor_divide(n_train, n_folds + 1)
    is_train = index < n_train
    block = F.greatest(
        n_folds - 1 - floor_divide(n_train - 1 - index, block_size), F.lit(-1)
    )
    return (
        F.when(is_train, TRAIN).otherwise(TEST),
        F.when(is_train & (block_size > 0), block.cast("int")),
    )
