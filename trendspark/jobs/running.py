"""Helpers for running independent writes concurrently and resuming interrupted jobs."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.functions.numeric import floor_divide
from trendspark.models.histories import build_training_histories
from trendspark.operators.partitioning import hash_bucket
from trendspark.sources.batches import BatchStore, BatchTable
from trendspark.sources.scratch import materialize

# Default number of batches in which a job commits its assets or files, regardless of input size.
DEFAULT_NUM_COMMITS = 4


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def write_tables(
    store: BatchStore, batch: int, tables: Mapping[BatchTable, DataFrame]
) -> list[DataFrame]:
    """Write several independent tables of one batch concurrently."""
    steps = (partial(store.write, table, batch, df) for table, df in tables.items())
    return run_concurrently(store.spark, *steps)


def write_and_commit_batches(
    store: BatchStore,
    writers: Sequence[Callable[[int], object]],
    max_workers: int = DEFAULT_NUM_COMMITS,
) -> None:
    """Assign each writer of append-only tables a new batch, and commit it once it and all earlier batches finish.

    Up to ``max_workers`` writers run concurrently so that straggler tasks do not leave the cluster idle.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        batch_writers = enumerate(
            map(inheritable_thread_target(store.spark), writers), store.next_batch()
        )
        futures = {batch: pool.submit(writer, batch) for batch, writer in batch_writers}
        for batch, future in futures.items():
            future.result()
            store.commit(batch)
    finally:
        pool.shutdown(cancel_futures=True)


def process_new_keys(
    store: BatchStore,
    df: DataFrame,
    key: str,
    write_batch: Callable[[DataFrame, int], object],
    commits: int = DEFAULT_NUM_COMMITS,
    deal_by: str | None = None,
) -> None:
    """Call ``write_batch`` on the rows of every key that the store has not yet recorded as processed.

    The rows are split into ``commits`` shards and materialized once, so each batch reads only its own shard. Rows are
    sharded by key hash, or by the integer column ``deal_by``, which must be constant within a key.
    Each batch is committed together with its list of keys, so an interrupted run loses only its uncommitted
    batches and no committed key is processed again.
    """
    finished_keys_table = _finished_keys_table(key)
    has_commits = store.next_batch() > 0
    if has_commits:
        df = df.join(store.read(finished_keys_table), key, "left_anti")
    shard_expr = F.col(deal_by) % commits if deal_by else hash_bucket([key], commits)
    sharded_df = materialize(
        df.withColumn("share", shard_expr), "shares", partition_by="share"
    )
    shards = sorted(
        row["share"] for row in sharded_df.select("share").distinct().collect()
    )

    def process_shard(shard: int, batch: int) -> None:
        batch_df = sharded_df.filter(F.col("share") == shard).drop("share")
        write_keys = partial(
            store.write, finished_keys_table, batch, _digests_by_key(batch_df, key)
        )
        run_concurrently(store.spark, partial(write_batch, batch_df, batch), write_keys)

    # The first run creates empty tables even if there are no keys.
    write_and_commit_batches(
        store,
        [
            partial(process_shard, shard)
            for shard in (shards if shards or has_commits else [0])
        ],
    )


def process_new_histories(
    store: BatchStore,
    split_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    commits: int = DEFAULT_NUM_COMMITS,
) -> None:
    """Run :func:`process_new_keys` on the per-asset training histories.

    The histories are built and partitioned once, and each shard is a subset of those partitions. Models with similar
    history lengths therefore still train together, regardless of the number of shards.
    """
    histories = build_training_histories(split_df, least_tasks=commits).withColumn(
        "task", F.spark_partition_id()
    )

    def process_shard(batch_df: DataFrame, batch: int) -> None:
        partition_id = floor_divide("task", commits).cast("int")
        n_partitions = (batch_df.agg(F.max(partition_id)).first()[0] or 0) + 1
        write_batch(
            batch_df.repartitionById(n_partitions, partition_id).drop("task"), batch
        )

    process_new_keys(store, histories, "asset", process_shard, commits, deal_by="task")


def changed_keys(store: BatchStore, df: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows have changed since :func:`process_new_keys` processed them."""
    stored_digests = store.read(_finished_keys_table(key)).withColumnRenamed(
        "digest", "earlier"
    )
    return (
        _digests_by_key(df, key)
        .join(stored_digests, key)
        .filter(F.col("digest") != F.col("earlier"))
        .select(key)
    )


def _finished_keys_table(key: str) -> BatchTable:
    return BatchTable(f"finished_{key}")


def _digests_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.bit_xor(F.xxhash64(*df.columns)).alias("digest"))
