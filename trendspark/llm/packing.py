"""Best-fit packing of documents into training sequences to reduce padding and document splits."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from trendspark.llm.bin_search import pack_items
from trendspark.llm.prefix_sums import with_exclusive_prefix_sum
from trendspark.llm.tokenizing import make_batch_encoder
from trendspark.sources.scratch import materialize

PIECES_PER_SHARD = 16_384
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def split_into_pieces(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id`` and split only the documents longer than ``capacity``.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, ``start`` within the document, ``length``,
    and ``ids`` as little-endian 32-bit integers. A null or empty text yields one piece containing only ``end_id``.
    Every row is treated as a document, including duplicates and rows with a null id. Other columns are ignored, and
    empty input returns no rows.
    """
    encode = make_batch_encoder(docs.sparkSession, vocabulary, end_id)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in encode(batches):
            n_pieces = -(-np.diff(offsets) // capacity)
            doc_idx = lengths_to_parent_indices(n_pieces)
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            bounds = np.append(offsets[doc_idx] + piece_idx * capacity, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(bounds),
                    "ids": to_binary_array(ids.astype("<i4", copy=False), bounds),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        split_documents, PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Bin-pack pieces into sequences, assigning each a ``sequence_id`` and a contiguous ``offset`` within it.

    Pieces are ranked by length and distributed round-robin to shards of at most ``pieces_per_shard``, so every
    shard has the length distribution of the full corpus, even with many ties. Shards are packed independently,
    which costs about one partially filled sequence per shard. The result does not depend on partitioning.
    Columns other than ``doc_id``, ``piece`` and ``length`` pass through regardless of name, except that an existing
    ``sequence_id`` or ``offset`` is overwritten. Passthrough columns are shuffled only once, in the final join.
    Duplicate pieces are each assigned a position, and empty input returns no rows.
    """
    row_struct = F.struct(*pieces.drop("sequence_id", "offset")).alias("row")
    keyed_df = materialize(
        pieces.select(F.monotonically_increasing_id().alias("tie"), row_struct),
        "pieces",
    )
    n_shards = max(1, math.ceil(keyed_df.count() / pieces_per_shard))
    sizes = keyed_df.select("row.length", "row.doc_id", "row.piece", "tie")
    ranked_df = with_exclusive_prefix_sum(sizes, sizes.columns, F.lit(1), "rank")

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("rank")
        lengths = shard["length"].to_numpy().astype(np.int64)
        if not 0 < lengths[0] <= lengths[-1] <= capacity:
            raise ValueError(f"pieces must hold 1 to {capacity} tokens")
        bins = pack_items(lengths, capacity)
        order = np.argsort(bins, kind="stable")
        bins = bins[order]
        starts = lengths_to_offsets(lengths[order])[:-1]
        seq_ids = bins * n_shards + shard["shard"][0].as_py()
        offsets = starts - starts[np.searchsorted(bins, bins)]
        return pa.table(
            {"tie": shard["tie"].take(order), "sequence_id": seq_ids, "offset": offsets}
        )

    shards = ranked_df.withColumn("shard", F.col("rank") % n_shards).groupBy("shard")
    assignments = shards.applyInArrow(
        pack_shard, "tie bigint, sequence_id bigint, offset bigint"
    )
    return keyed_df.join(assignments, "tie").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with the concatenated ``ids``, ``doc_ids`` and ``offsets`` of its pieces.

    Each group is a single sequence, so its size is bounded by the capacity. Null document ids keep their position,
    other columns are ignored, and empty input returns no rows.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
