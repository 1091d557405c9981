"""ORC storage for token ids, which a training job can read in parallel or by document.

Each row is a document: ``doc_id``, ``n_tokens`` and ``ids``. ORC stores the ids of a stripe as one
run-length encoded, bit-packed integer stream. Stripes are the unit of parallel reading, and their
statistics, row indexes and Bloom filters on ``doc_id`` let a lookup skip nearly all unrelated data.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.llm.arrays import to_binary_array, lengths_to_offsets
from trendspark.llm.prefix_sums import with_exclusive_prefix_sum
from trendspark.llm.tokenizing import make_batch_encoder
from trendspark.sources.scratch import materialize

SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"


@dataclass(frozen=True)
class OrcLayout:
    """ORC stripe, index and compression settings. Each row is a whole document, so the row index stride is short."""

    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | float]:
        """Return the layout as options for Spark's ORC writer."""
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.create.index": "true",
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each full ``text``, append ``end_id`` and write the token ids to the new directory ``path``.

    In filename order, the files contain the documents sorted by ascending ``doc_id``, nulls first.
    A null or empty text encodes to just ``end_id``; duplicate rows are preserved; other columns are ignored.
    An empty input produces a directory with no rows. Texts are sorted before tokenization because they are smaller
    than their token ids.
    """
    encode = make_batch_encoder(docs.sparkSession, vocabulary, end_id)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in encode(batches):
            id_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "ids": id_lists,
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    sorted_texts.mapInArrow(tokenize_partition, SCHEMA).write.options(
        **layout.options()
    ).orc(path)


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read all tokenized documents, or use the ORC indexes to read only those in ``doc_ids``."""
    tokenized_docs = spark.read.schema(SCHEMA).orc(path)
    return (
        tokenized_docs
        if doc_ids is None
        else tokenized_docs.filter(F.col("doc_id").isin(list(doc_ids)))
    )


def build_token_manifest(tokenized_docs: DataFrame) -> DataFrame:
    """Build a manifest with each document's ``start`` (global token offset), ``n_tokens`` and ``ids_crc32``.

    All three are derived from the stored token ids, so the manifest also verifies the files. The checksum is
    computed over the ids as little-endian 32-bit integers.
    """

    def serialize_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch["ids"].value_lengths().to_numpy().astype(np.int64)
            ids = to_binary_array(
                batch["ids"].flatten().to_numpy().astype("<i4", copy=False),
                lengths_to_offsets(counts),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": counts, "ids": ids}
            )

    serialized = tokenized_docs.select("doc_id", "ids").mapInArrow(
        serialize_ids, "doc_id bigint, n_tokens bigint, ids binary"
    )
    digests = materialize(
        serialized.select("doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32")),
        "token-digests",
    )
    manifest = with_exclusive_prefix_sum(
        digests, ["doc_id", "ids_crc32"], F.col("n_tokens"), "start"
    )
    return manifest.select("doc_id", "start", "n_tokens", "ids_crc32")
