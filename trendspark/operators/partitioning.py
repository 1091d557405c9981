"""Partitioning helpers that mitigate data skew and balance compute-heavy work across tasks."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

# Chained windows sort a task's rows up to a dozen times, at about 250 bytes per row.
SERIES_ROWS_PER_TASK = 250_000


def hash_bucket(columns: Sequence[str], buckets: int) -> Column:
    """Hash ``columns`` to a deterministic bucket number, so task retries produce the same result."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    n_salts: int = 32,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a much smaller lookup table with one row per key.

    Each key is split into ``n_salts`` buckets by hashing the ``spread_by`` columns, and the
    lookup table is replicated once per salt.
    """
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    salted = df.withColumn("_salt", hash_bucket(spread_by, n_salts))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, tuple[Callable[[Column], Column], Column]],
    spread_by: Sequence[str],
    window: WindowSpec | None = None,
    n_salts: int = 256,
) -> DataFrame:
    """Add group aggregates to each row, as a window would, without shuffling a whole group to one task.

    Each aggregate is a pair such as ``(F.sum, value)`` or ``(F.max, value)``. It is first
    computed per salt bucket, so the window only sees one row per bucket. A custom ``window``
    may span groups, but must reference only the ``keys``.
    """
    salted_keys = [*keys, "_salt"]
    window = window or summary_window(keys, "_salt")
    salted = df.withColumn("_salt", hash_bucket(spread_by, n_salts))
    partials = salted.groupBy(*salted_keys).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    merged = partials.withColumns(
        {name: agg_fn(F.col(name)).over(window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted.join(merged, salted_keys).select(*df.columns, *aggs)


def summary_window(keys: Sequence[str], part: str) -> WindowSpec:
    """Return a window over each group's summary rows, one per numbered ``part``.

    Without keys, the few summary rows form a single group. Partitioning by an always-true
    expression then suppresses Spark's warning about moving all data to a single partition.
    """
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.col(part) >= 0)


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame across all cores."""
    # Repartitioning by the keys themselves would be optimized away after a join on them,
    # even if that join is later converted to a broadcast join.
    return df.repartition(get_shuffle_partitions(df), F.xxhash64(*keys))


def estimate_series_partitions(spark: SparkSession, n_rows: int) -> int:
    """Estimate the partition count needed for windows over ``n_rows`` rows to sort in memory."""
    return (
        estimate_task_count(spark, n_rows, SERIES_ROWS_PER_TASK)
        if n_rows > SERIES_ROWS_PER_TASK
        else 1
    )


def repartition_by_series(
    df: DataFrame, keys: Sequence[str], n_tasks: int
) -> DataFrame:
    """Repartition by series key so that windows over each series need no further shuffle.

    ``n_tasks`` comes from :func:`estimate_series_partitions`. Adaptive query execution (AQE) sizes partitions by
    compressed bytes and would give a task millions of narrow rows that the windows widen tenfold. Data that fits
    in one task is left to AQE.
    """
    return df.repartition(n_tasks, *keys) if n_tasks > 1 else df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core.

    AQE sizes partitions by bytes and would coalesce small but compute-heavy data into
    a few tasks. It does not override an explicit partition count.
    """
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_task_count(spark: SparkSession, n_items: int, items_per_task: int) -> int:
    """Estimate the task count for expensive items, with at most ``items_per_task`` per task and no idle cores.

    The count scales with the workload, so dynamic allocation requests enough executors.
    """
    return max(
        1,
        math.ceil(n_items / items_per_task),
        min(n_items, spark.sparkContext.defaultParallelism),
    )


def round_up_to_full_waves(spark: SparkSession, n_tasks: int) -> int:
    """Round up a count of long, equally sized tasks so that the last wave does not leave most cores idle."""
    tasks_per_wave = min(n_tasks, spark.sparkContext.defaultParallelism)
    return math.ceil(n_tasks / tasks_per_wave) * tasks_per_wave
