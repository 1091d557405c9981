"""Incremental restatement of stored signals from new records, without rereading the source feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.operators.calendar import with_calendar_clock
from trendspark.operators.market import OBSERVATION_COLUMNS
from trendspark.operators.panel import DAY_KEY
from trendspark.operators.series import ASSET_SERIES, CALENDAR_CLOCK
from trendspark.operators.signals import TrendRule, with_sigma, with_signals

_DERIVED_COLUMNS = ["price", "trend", "position", "sigma"]


def restate_signals(
    stored_df: DataFrame, updates_df: DataFrame, calendar_df: DataFrame, rule: TrendRule
) -> DataFrame:
    """Merge ``updates_df``, which has at most one record per asset and day, into the stored signals.

    The highest ``record_id`` per asset and day is kept, and a null ``ret`` deletes that row. Each asset is recomputed
    from the first date whose return or calendar index changed; earlier rows are reused. Every step operates per
    asset, so inputs that are co-partitioned by asset are not shuffled.
    """
    index_column = CALENDAR_CLOCK.tick
    # Spark does not detect that the union preserves partitioning if its left side is a bucketed scan.
    versions_df = updates_df.select(*DAY_KEY, "record_id", "ret").unionByName(
        stored_df.select(
            *DAY_KEY,
            "record_id",
            "ret",
            *_DERIVED_COLUMNS,
            F.col(index_column).alias("old_tick"),
        ),
        allowMissingColumns=True,
    )
    merged_df = versions_df.groupBy(*DAY_KEY).agg(
        F.max("record_id").alias("record_id"),
        F.max_by("ret", "record_id").alias("ret"),
        F.max(F.when(F.isnotnull("old_tick"), F.col("ret"))).alias("old_ret"),
        *(F.max(name).alias(name) for name in ["old_tick", *_DERIVED_COLUMNS]),
    )

    has_changed = ~F.col("ret").eqNullSafe(F.col("old_ret")) | (
        F.col(index_column) != F.col("old_tick")
    )
    restart_date = F.min(F.when(has_changed, F.col("trade_date"))).over(
        ASSET_SERIES.whole
    )
    merged_df = (
        with_calendar_clock(merged_df, calendar_df)
        .withColumn("restart", restart_date)
        .filter(F.isnotnull("ret"))
    )
    is_stale = F.col("trade_date") >= F.col("restart")

    history_df = merged_df.filter(F.isnotnull("restart")).select(
        *OBSERVATION_COLUMNS,
        "record_id",
        F.count_if(is_stale).over(ASSET_SERIES.whole).alias("n_stale"),
    )
    recomputed_df = with_signals(
        with_sigma(history_df, span=rule.span), rule, latest=F.col("n_stale")
    )
    unchanged_df = merged_df.filter(~is_stale.eqNullSafe(True))
    return unchanged_df.select(*stored_df.columns).union(
        recomputed_df.select(*stored_df.columns)
    )
