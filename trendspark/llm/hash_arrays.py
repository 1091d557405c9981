"""Lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays that workers memory-map.

A table has one file per shard, so a task builds or maps only one shard at a time. Within a shard, the top 48 bits
of a hash form its address: a 16-bit prefix selects a range of the sorted array, which stores the 32-bit suffixes.
With a million entries per shard, the false positive rate is about one in 300 million lookups, regardless of table
size. Most entries share a few distinct rows of counts, so rows are dictionary-encoded and entries store an index.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple, Protocol
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.arrays import (
    to_binary_array,
    slice_by_weight,
    lengths_to_offsets,
    get_bytes_and_offsets,
    iter_text_chunks,
)
from trendspark.llm.sorting import (
    combine_hashes,
    iter_key_runs,
    run_bounds,
    stable_argsort,
)
from trendspark.sources.scratch import materialize

_N_HASH_RANGES = 1 << 16
_BLOCK_BYTES = 4 << 20
_BLOCKS_PER_ROW_GROUP = 2
_REQUEST_BYTES_PER_BATCH = 1 << 20
_MESSAGE_SCHEMA = "block bigint, table int, shard bigint, content binary"


class Shard(NamedTuple):
    """The arrays of one shard file. Row 0 is all zeros, and a trailing sentinel entry keeps searches in bounds."""

    rows: np.ndarray
    directory: np.ndarray
    tails: np.ndarray
    row_numbers: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray) -> "Shard":
        """Build a shard from distinct hashes in ascending order, with one row of ``counts`` per hash."""
        row_hashes, row_indices = np.unique(
            combine_hashes(counts.T.view(np.uint64)), return_inverse=True
        )
        rows = np.zeros((len(row_hashes) + 1, counts.shape[1]), np.int64)
        rows[row_indices + 1] = counts
        prefixes, suffixes = _hash_to_address(hashes)
        directory = lengths_to_offsets(
            np.bincount(prefixes, minlength=_N_HASH_RANGES)
        ).astype(np.uint32)
        row_indices = np.append(row_indices + 1, 0).astype(
            np.min_scalar_type(len(row_hashes))
        )
        return cls(rows, directory, np.append(suffixes, np.uint32(0)), row_indices)

    @classmethod
    def over(cls, content: pa.Buffer) -> "Shard":
        """Create a shard from zero-copy views of a file buffer, without reading ahead."""
        n_rows, width, n_entries = np.frombuffer(content, np.int64, 3).tolist()
        sizes = n_rows * width, _N_HASH_RANGES + 1, n_entries, n_entries
        arrays, offset = [], 24
        for dtype, size in zip(
            (np.int64, np.uint32, np.uint32, np.min_scalar_type(n_rows - 1)), sizes
        ):
            arrays.append(np.frombuffer(content, dtype, size, offset))
            offset += arrays[-1].nbytes
        return cls(arrays[0].reshape(n_rows, width), *arrays[1:])

    def write(self, file: pa.NativeFile) -> None:
        """Serialize the shard in the format that :meth:`over` reads."""
        for array in (np.array([*self.rows.shape, len(self.tails)], np.int64), *self):
            file.write(array.tobytes())

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Look up each hash's counts by binary search within its prefix range. Missing hashes return zeros."""
        prefixes, suffixes = _hash_to_address(hashes)
        positions = self.directory[prefixes].astype(np.int64)
        remaining = self.directory[prefixes + 1] - positions
        for _ in range(int(remaining.max(initial=1) - 1).bit_length()):
            steps = remaining >> 1
            positions += steps * (self.tails[positions + steps] <= suffixes)
            remaining -= steps
        found = (remaining > 0) & (self.tails[positions] == suffixes)
        return self.rows.take(self.row_numbers[positions] * found, axis=0)


@dataclass(frozen=True)
class HashTable:
    """A sharded table with ``width`` counts per hash. The ``folder`` URI must be accessible to every worker."""

    folder: str
    n_shards: int
    width: int

    def shards_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard id for each hash."""
        return (hashes % np.uint64(self.n_shards)).view(np.int64)

    def write_shard(self, shard_id: int, shard: Shard) -> None:
        """Write a shard atomically, so failed or retried tasks are safe."""
        filesystem, path = self._locate(shard_id)
        temp_path = f"{path}.{uuid.uuid4().hex}"
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(temp_path) as file:
            shard.write(file)
        filesystem.move(temp_path, path)

    def open_shard(self, shard_id: int) -> Shard:
        """Memory-map a shard for as long as it is in use, or download it if the storage is not locally mounted."""
        filesystem, path = self._locate(shard_id)
        with (
            pa.memory_map(path)
            if filesystem.type_name == "local"
            else filesystem.open_input_file(path)
        ) as file:
            return Shard.over(file.read_buffer())

    def _locate(self, shard_id: int) -> tuple[fs.FileSystem, str]:
        # Hadoop and Arrow use different URI schemes for S3.
        uri = f"{self.folder}/{shard_id // 1000}/{shard_id}.hashes".replace(
            "s3a://", "s3://", 1
        )
        return fs.FileSystem.from_uri(quote(uri, safe=":/@"))


class BlockLookup(Protocol):
    """Provides the hashes to look up in each table for a block of texts, and processes the results."""

    hashes: Sequence[np.ndarray]

    def finish(
        self, rows: pa.RecordBatch, counts: Iterator[np.ndarray]
    ) -> pa.RecordBatch:
        """Compute the block's output. ``counts`` yields one array per table, with one row per requested hash."""


def read_in_place(
    docs: DataFrame,
    tables: Sequence[HashTable],
    read: Callable[[pa.Array], BlockLookup],
    schema: str,
) -> DataFrame:
    """Process each block of ``text`` with map-side lookups, avoiding a shuffle. Each task reads all shards in turn."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_chunks(batches, most_bytes=_BLOCK_BYTES):
            lookup = read(texts)
            yield lookup.finish(
                rows,
                (_LookupRequest(*args).answer() for args in zip(tables, lookup.hashes)),
            )

    return docs.mapInArrow(process_partition, schema)


def read_by_shard(
    docs: DataFrame,
    tables: Sequence[HashTable],
    read: Callable[[pa.Array], BlockLookup],
    schema: str,
) -> DataFrame:
    """Shuffle hashes to their shards and counts back. Equivalent to :func:`read_in_place`, for tables of any size.

    Each shard is opened by one task. Hashes are deduplicated per block, so frequent ones do not become hot keys.
    Each step processes one block or one megabyte of requests at a time, regardless of partition size.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in iter_text_chunks(batches, most_bytes=_BLOCK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
            ) as writer:
                writer.write_batch(rows)
            yield pa.record_batch({"content": [sink.getvalue().to_pybytes()]})

    def deserialize_block(
        content: pa.BinaryScalar,
    ) -> tuple[pa.RecordBatch, BlockLookup]:
        rows = pa.ipc.open_stream(content.as_py()).read_next_batch()
        return rows, read(rows["text"].fill_null(""))

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, content in zip(batch["block"], batch["content"]):
                for table_id, request in enumerate(
                    map(_LookupRequest, tables, deserialize_block(content)[1].hashes)
                ):
                    id_columns = (
                        pa.repeat(value, len(request.shards))
                        for value in (block_id, np.int32(table_id))
                    )
                    columns = (
                        *id_columns,
                        request.shards,
                        _pack_addresses(request.hashes, request.bounds),
                    )
                    yield pa.record_batch(
                        list(columns), ["block", "table", "shard", "content"]
                    )

    def look_up_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (table_id, shard_id), runs in groupby(
            iter_key_runs(batches, "table", "shard"), key=lambda run: run[0]
        ):
            shard = tables[table_id].open_shard(shard_id)
            for _, messages in runs:
                for chunk in slice_by_weight(
                    pc.binary_length(messages["content"]).to_numpy(),
                    _REQUEST_BYTES_PER_BATCH,
                ):
                    hashes, offsets = _unpack_addresses(messages["content"][chunk])
                    counts = _pack_counts(
                        shard.look_up(hashes).ravel(), offsets * tables[table_id].width
                    )
                    yield messages[chunk].set_column(3, "content", counts)

    def finalize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(iter_key_runs(batches, "block"), key=lambda run: run[0]):
            messages = pa.concat_batches([part for _, part in runs])
            block_content, *packed_counts = (
                run["content"] for _, run in iter_key_runs([messages], "table")
            )
            rows, lookup = deserialize_block(block_content[0])
            responses = zip(
                map(_LookupRequest, tables, lookup.hashes), packed_counts, strict=True
            )
            yield lookup.finish(
                rows,
                (
                    request.spread(_unpack_counts(packed))
                    for request, packed in responses
                ),
            )

    blocks = docs.mapInArrow(serialize_blocks, "content binary").withColumn(
        "block", F.monotonically_increasing_id()
    )
    blocks = materialize(blocks, "text-blocks", rows_per_group=_BLOCKS_PER_ROW_GROUP)
    requests = blocks.mapInArrow(build_requests, _MESSAGE_SCHEMA).repartition(
        "table", "shard"
    )
    responses = requests.sortWithinPartitions("table", "shard").mapInArrow(
        look_up_counts, _MESSAGE_SCHEMA
    )
    messages = responses.unionByName(
        blocks.withColumn("table", F.lit(-1)), allowMissingColumns=True
    )
    return (
        messages.repartition("block")
        .sortWithinPartitions("block", "table", "shard")
        .mapInArrow(finalize_blocks, schema)
    )


class _LookupRequest:
    """The deduplicated ``hashes`` that a block looks up in one table, grouped by shard."""

    def __init__(self, table: HashTable, hashes: np.ndarray):
        unique_hashes, inverse_indices = np.unique(hashes, return_inverse=True)
        shard_ids = table.shards_of(unique_hashes)
        order = stable_argsort(shard_ids)
        self.hashes = unique_hashes[order]
        self.bounds = run_bounds(shard_ids[order])
        self.shards = shard_ids[order[self.bounds[:-1]]]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        self._table = table
        self._places = inverse_order[inverse_indices]

    def answer(self) -> np.ndarray:
        runs = zip(self.shards.tolist(), np.split(self.hashes, self.bounds[1:-1]))
        return self.spread(
            np.concatenate(
                [
                    self._table.open_shard(shard_id).look_up(run)
                    for shard_id, run in runs
                ]
            )
        )

    def spread(self, counts: np.ndarray) -> np.ndarray:
        return counts.reshape(-1, self._table.width).take(self._places, axis=0)


def _pack_addresses(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list of hashes into one binary value, keeping only the 48 bits used for lookup within a shard."""
    return to_binary_array(
        hashes.view(np.uint16).reshape(-1, 4)[:, 1:].ravel(), 3 * offsets
    )


def _unpack_addresses(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    content, offsets = get_bytes_and_offsets(packed)
    return (
        np.pad(content.view(np.uint16).reshape(-1, 3), ((0, 0), (1, 0)))
        .view(np.uint64)
        .ravel(),
        offsets // 6,
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list of counts as one binary value of LEB128 varints. Nearly all counts fit in one byte."""
    multibyte_indices = np.flatnonzero(counts > 127)
    shifted = counts[multibyte_indices, None] >> np.arange(0, 63, 7)
    has_continuation = shifted > 127
    n_continuations = has_continuation.sum(axis=1)
    last_bytes = counts.astype(np.uint8)
    last_bytes[multibyte_indices] = counts[multibyte_indices] >> 7 * n_continuations
    positions = np.repeat(multibyte_indices, n_continuations)
    content = np.insert(
        last_bytes, positions, shifted[has_continuation].astype(np.uint8) | 128
    )
    return to_binary_array(content, offsets + np.searchsorted(positions, offsets))


def _unpack_counts(packed: pa.Array) -> np.ndarray:
    content, _ = get_bytes_and_offsets(packed)
    counts = content[content <= 127].astype(np.int64)
    continuations = np.flatnonzero(content > 127)
    multibyte_indices, starts, n_continuations = np.unique(
        continuations - np.arange(len(continuations)),
        return_index=True,
        return_counts=True,
    )
    shifts = 7 * (np.arange(len(continuations)) - np.repeat(starts, n_continuations))
    low_bits = np.add.reduceat(
        (content[continuations] & 127).astype(np.int64) << shifts, starts
    )
    counts[multibyte_indices] = (
        counts[multibyte_indices] << 7 * n_continuations | low_bits
    )
    return counts


def _hash_to_address(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> np.uint64(48)).view(np.int64), (hashes >> np.uint64(16)).astype(
        np.uint32
    )
