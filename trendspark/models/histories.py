"""Feature histories stored as one row per asset, the unit of work for every per-asset model.

A history has at most one entry per trading date, so even the longest is a few hundred kilobytes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.operators.features import FEATURES
from trendspark.operators.partitioning import (
    hash_bucket,
    estimate_series_partitions,
    get_shuffle_partitions,
    estimate_task_count,
    round_up_to_full_waves,
)
from trendspark.operators.sequences import collect_ordered_arrays
from trendspark.operators.splits import TRAIN

N_FEATURES = len(FEATURES)

# Maximum number of tasks that one asset's models can be distributed across.
_N_SALT_BUCKETS = 1024
_ASSETS_PER_TASK = 1000


def build_training_histories(split_df: DataFrame, least_tasks: int = 1) -> DataFrame:
    """Collect each asset's training rows into arrays of row-major ``features``, ``labels`` and fold ``blocks``.

    Range partitioning gives every task about the same number of rows, from histories of similar length.
    Choosing the partition count triggers a count of the assets, so ``split_df`` should be materialized.
    """
    array_cols = {
        "features": F.array(*FEATURES),
        "labels": F.col("label"),
        "blocks": F.coalesce("asset_block", F.lit(-1)),
    }
    partition_keys = ["last_row_no", "asset"]
    train_df = split_df.filter(F.col("asset_split") == TRAIN)
    n_assets = train_df.filter(F.col("row_no") == 0).count()
    n_tasks = max(
        least_tasks,
        estimate_task_count(train_df.sparkSession, n_assets, _ASSETS_PER_TASK),
    )
    train_df = train_df.repartitionByRange(
        round_up_to_full_waves(train_df.sparkSession, n_tasks), *partition_keys
    )
    return collect_ordered_arrays(train_df, partition_keys, array_cols).select(
        "asset", F.flatten("features").alias("features"), "labels", "blocks"
    )


def with_histories(
    models: DataFrame,
    features_df: DataFrame,
    skip_salting: bool = False,
    **array_cols: Column
) -> DataFrame:
    """Inner join each model to its asset's ``dates``, ``features`` and any additional ``array_cols``.

    The join is salted to handle skew: an asset's models are hashed into buckets and its history is
    replicated to each non-empty bucket, so an asset with many models is scored by many tasks. If every
    asset is known to have only a few models, set ``skip_salting`` to join on asset alone and shuffle the
    history just once. This counts the rows to size the partitions, so ``features_df`` should be materialized.
    """
    array_cols = {"features": F.array(*FEATURES), **array_cols}
    n_tasks = get_shuffle_partitions(features_df)
    if skip_salting:
        n_tasks = max(
            n_tasks,
            estimate_series_partitions(features_df.sparkSession, features_df.count()),
        )
        return models.join(
            collect_ordered_arrays(
                features_df.repartition(n_tasks, "asset"), ["asset"], array_cols
            ),
            "asset",
        )
    histories = collect_ordered_arrays(features_df, ["asset"], array_cols)
    join_keys = ["asset", "_lane"]
    salted_models = models.withColumn(
        "_lane", hash_bucket(["model_id"], _N_SALT_BUCKETS)
    )
    salted_histories = histories.join(
        salted_models.select(*join_keys).distinct(), "asset"
    )
    return (
        salted_models.repartition(n_tasks, *join_keys)
        .join(salted_histories.repartition(n_tasks, *join_keys), join_keys)
        .drop("_lane")
    )
