"""The shared trading calendar and business-month resampling.

A calendar has one row per date, so at most 366 per year regardless of feed size. This
makes it safe to index in a single task and to broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.functions.aggregates import last_non_null
from trendspark.functions.dates import business_month_end, last_weekday, month_number
from trendspark.operators.series import ASSET_SERIES, CALENDAR_CLOCK, Series


def get_trading_dates(rows: DataFrame) -> DataFrame:
    """Return the distinct non-null trade dates, including those whose rows have only null values."""
    return rows.select("trade_date").filter(F.isnotnull("trade_date")).distinct()


def trading_calendar(rows: DataFrame) -> DataFrame:
    """Return the trading dates with the calendar clock columns."""
    dates = get_trading_dates(rows).agg(
        F.sort_array(F.collect_list("trade_date")).alias("dates")
    )
    return dates.withColumn(CALENDAR_CLOCK.last, F.size("dates") - 1).select(
        F.posexplode("dates").alias(CALENDAR_CLOCK.tick, "trade_date"),
        CALENDAR_CLOCK.last,
    )


def count_trading_dates(rows: DataFrame) -> Column:
    """Return the number of trading dates as a scalar subquery."""
    return get_trading_dates(rows).agg(F.count(F.lit(1))).scalar()


def with_calendar_clock(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the calendar clock columns. Rows whose date is not on the calendar are dropped."""
    return rows.join(F.broadcast(calendar), "trade_date")


def reindex_calendar(panel: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per asset and calendar date, with a null ``ret`` on missing days.

    Each panel row is exploded to cover the gap that follows it, so only the sparse panel is
    shuffled, never the dense result. An asset whose only row has a null date still gets
    a null row for every calendar date.
    """
    tick = F.col("_tick")
    series = Series(ASSET_SERIES.keys, "_tick")
    date_index = F.broadcast(calendar.select("trade_date", "cal_idx"))
    sparse = panel.join(date_index, "trade_date", "left").select(
        "asset", "ret", F.coalesce("cal_idx", F.lit(-1)).alias("_tick")
    )
    spans = sparse.withColumns(
        {
            "_from": F.when(F.row_number().over(series.ordered) == 1, 0).otherwise(
                tick
            ),
            "_next": F.lead(tick).over(series.ordered),
        }
    ).withColumn(
        "_through", F.coalesce("_next", count_trading_dates(calendar)).cast("int") - 1
    )
    dense = spans.filter(F.col("_from") <= F.col("_through")).withColumn(
        "cal_idx", F.explode(F.sequence("_from", "_through"))
    )
    return dense.join(date_index, "cal_idx").select(
        "asset",
        "trade_date",
        "cal_idx",
        F.when(F.col("cal_idx") == tick, F.col("ret")).alias("ret"),
    )


def to_monthly_series(series: Series) -> Series:
    """Return a series with the same keys, ordered by business month end."""
    return Series(series.keys, "month_end")


def aggregate_by_month(
    rows: DataFrame, aggregates: Mapping[str, Column], series: Series = ASSET_SERIES
) -> DataFrame:
    """Aggregate each series to one row per business month, from its first month through its last.

    Months without rows are included, with null for every aggregate.
    """
    monthly = rows.groupBy(
        *series.keys, business_month_end(series.time).alias("month_end")
    ).agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    month_idx = month_number("month_end")
    gap_months = F.coalesce(
        F.lead(month_idx).over(to_monthly_series(series).ordered) - month_idx - 1,
        F.lit(0),
    )
    return (
        monthly.withColumn("_empty_after", gap_months)
        .withColumn("_ahead", F.explode(F.sequence(F.lit(0), "_empty_after")))
        .select(
            *series.keys,
            last_weekday(F.add_months("month_end", "_ahead")).alias("month_end"),
            *(
                F.when(F.col("_ahead") == 0, F.col(name)).alias(name)
                for name in aggregates
            ),
        )
    )


def resample_month_end(
    rows: DataFrame, columns: Sequence[str], series: Series = ASSET_SERIES
) -> DataFrame:
    """Return the last non-null value of each column for every business month in each series' date range."""
    last_values = {name: last_non_null(name, series.time) for name in columns}
    return aggregate_by_month(rows, last_values, series)
