"""Pairwise comparison within hash buckets without materializing a row per pair.

Each bucket is split into blocks of bounded size. A *tile* is one block compared with itself, or two compared with
each other. Tiles are distributed across all tasks, so buckets can be arbitrarily skewed. Pairs exist only
as array indices inside a task.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    rebatch_by_group,
)
from trendspark.llm.hot_keys import skew_join
from trendspark.sources.scratch import materialize

TILE_COLUMNS = ["tile", "band", "diagonal", "second", "member"]
TILE_SCHEMA = "tile bigint, band int, diagonal boolean, second boolean, member bigint"


def shared_buckets(
    df: DataFrame,
    signature_column: str,
    n_bands: int,
    band_bytes: int,
    *group_columns: str,
    weight: Column | int = 1
) -> DataFrame:
    """Return ``bucket``, ``band`` and ``member`` wherever two or more members share an LSH band of a binary signature.

    ``weight`` is the block capacity a member uses, and ``size`` is the total weight of its bucket.
    """
    band_value = F.substring(
        signature_column, F.col("band") * band_bytes + 1, F.lit(band_bytes)
    )
    bands = df.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(n_bands - 1))))
    bucket = F.xxhash64(*group_columns, "band", band_value).alias("bucket")
    members = bands.select(bucket, "band", "member", F.lit(weight).alias("weight"))
    sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("count"), F.sum("weight").alias("size"))
        .filter("count > 1")
    )
    return skew_join(
        members, materialize(sizes, "bucket-sizes"), "bucket", "count"
    ).drop("count")


def random_block(n_blocks: Column) -> Column:
    """Hash each member to one of ``n_blocks`` blocks, independently for each bucket."""
    return F.pmod(F.xxhash64("bucket", "member"), n_blocks)


def assign_tiles(
    members: DataFrame, block: Column, partner_blocks: Column
) -> DataFrame:
    """Assign each bucket member to the tiles that pair its block with each block in the ``partner_blocks`` array."""
    own, other = F.col("own"), F.col("other")
    paired = members.select(
        "bucket",
        "band",
        "member",
        block.alias("own"),
        F.explode(partner_blocks).alias("other"),
    )
    tile = F.xxhash64("bucket", F.least(own, other), F.greatest(own, other))
    return paired.select(tile, "band", own == other, own > other, "member").toDF(
        *TILE_COLUMNS
    )


def build_cross_component_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles that cover every pair in a bucket, except pairs within its largest ``component``."""
    component_sizes = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("count")
    )
    main_component = F.max(F.struct("count", "component")).alias("main")
    mixed_buckets = (
        component_sizes.groupBy("bucket")
        .agg(main_component, F.sum("count").alias("size"))
        .filter(F.col("main.count") < F.col("size"))
    )
    members = skew_join(
        members.drop("size"),
        materialize(mixed_buckets, "mixed-buckets"),
        "bucket",
        "size",
    )
    n_other_blocks = F.ceil((F.col("size") - F.col("main.count")) / block_size)
    n_main_blocks = F.ceil(F.col("main.count") / block_size)
    is_main = F.col("component") == F.col("main.component")
    block = F.when(is_main, n_other_blocks + random_block(n_main_blocks)).otherwise(
        random_block(n_other_blocks)
    )
    n_partners = F.when(is_main, n_other_blocks).otherwise(
        n_other_blocks + n_main_blocks
    )
    return assign_tiles(members, block, F.sequence(F.lit(0), n_partners - 1))


def map_tiles(
    tiled: DataFrame,
    compute: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to batches of complete tiles and their offsets. Tiles are batched because most are tiny."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, "tile"):
            yield compute(batch, offsets)

    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile", "second", "member")
        .mapInArrow(process_partition, schema)
    )


def comparison_ranges(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row in a batch of complete tiles, return the start index and count of later rows to compare it with."""
    is_diagonal, is_second = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("diagonal", "second")
    )
    tile_indices = lengths_to_parent_indices(np.diff(offsets))
    ends = offsets[1:][tile_indices]
    second_block_starts = (
        ends - np.diff(lengths_to_offsets(is_second)[offsets])[tile_indices]
    )
    starts = np.where(
        is_diagonal,
        np.arange(len(tile_indices)) + 1,
        np.where(is_second, ends, second_block_starts),
    )
    return starts, ends - starts
