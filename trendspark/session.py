"""Build a SparkSession with the recommended settings for these jobs. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A backtest chains a dozen window operators, each with several generated classes. The default
    # cache size of 100 entries causes constant eviction and recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Window functions take seconds per megabyte of returns, so small inputs should still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
    # Keep decades of daily rows in the in-memory window buffer instead of switching to a spillable one.
    "spark.sql.windowExec.buffer.in.memory.threshold": "32768",
    # A signal store has one sorted file per bucket, so window functions over it can skip the sort.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # The streaming jobs accept arbitrarily late rows, so their state must be able to outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "trendspark",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the launcher's setting applies."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
