"""Global prefix sums over a DataFrame without moving it into a single partition."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.llm.arrays import lengths_to_offsets
from trendspark.sources.scratch import materialize


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of the integer ``amount`` over all preceding rows when sorted by ``order_by``.

    Each range partition is summed independently and materialized, which pins the sampled range boundaries.
    Only the per-partition totals are then moved to a single task. ``df`` is read twice, so it should be cheap.
    """
    partitioned_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_range": F.spark_partition_id(), "_amount": amount.cast("long")})
    )

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            totals = running_total + lengths_to_offsets(batch["_amount"].to_numpy())
            running_total = totals[-1]
            yield batch.append_column("_within", pa.array(totals[:-1]))

    schema = partitioned_df.withColumn("_within", F.col("_amount")).schema
    local_sums = materialize(
        partitioned_df.mapInArrow(accumulate, schema), "range-sums"
    )
    partition_offsets = (
        local_sums.groupBy("_range")
        .agg(F.sum("_amount").alias("_total"))
        .select(
            "_range",
            (F.sum("_total").over(Window.orderBy("_range")) - F.col("_total")).alias(
                "_start"
            ),
        )
    )
    prefix_sum = (F.col("_start") + F.col("_within")).alias(output_col)
    return local_sums.join(F.broadcast(partition_offsets), "_range").select(
        *df.columns, prefix_sum
    )
