"""Materialize intermediate results in the cluster's shared checkpoint directory.

Unlike a cached or locally checkpointed DataFrame, a materialized table survives executor loss. It also
gives the optimizer accurate size statistics for planning downstream joins.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from trendspark.sources.filesystem import join_path, make_session_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    Falls back to a temporary directory only in local mode, where executors share one disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trendspark-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    scratch_dir = join_path(
        get_shared_folder(spark), f"trendspark-{label}-{uuid.uuid4().hex}"
    )
    make_session_folder(spark, scratch_dir)
    return scratch_dir


def materialize(
    df: DataFrame,
    label: str,
    partition_by: str | None = None,
    rows_per_group: int | None = None,
) -> DataFrame:
    """Eagerly write the DataFrame to a scratch directory and return a scan of the written table.

    Parquet processes a hundred rows at a time on write and thousands on read, regardless of row size, but never
    more than one row group. Use a small ``rows_per_group`` for megabyte-sized rows.
    """
    spark = df.sparkSession
    path = join_path(create_scratch_folder(spark, label), "rows")
    options = (
        {"parquet.block.row.count.limit": rows_per_group} if rows_per_group else {}
    )
    df.write.options(**options).parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)
