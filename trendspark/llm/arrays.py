"""Arrow and NumPy utilities shared by this package's Spark tasks.

Ragged arrays are stored as a flat array plus ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES_PER_CHUNK = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, a bijective mixing function."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight up to ``max_weight``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    most_bytes: int = TEXT_BYTES_PER_CHUNK,
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield (batch, texts) chunks of bounded text size, with nulls in ``texts`` replaced by empty strings.

    Working memory is proportional to the chunk size, so it depends on the longest text but not on Spark's batch size.
    """
    for batch in batches:
        texts = batch[column].fill_null("")
        for row_slice in slice_by_weight(
            pc.binary_length(texts).to_numpy(), most_bytes
        ):
            yield batch[row_slice], texts[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by an integer key so that no group spans batches, yielding (batch, group offsets)."""
    pending_group = None
    for batch in batches:
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        keys = batch[key].to_numpy()
        offsets = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
        if len(offsets) > 1:
            yield batch[: offsets[-1]], offsets
        pending_group = batch[offsets[-1] :]
    if pending_group is not None and pending_group.num_rows:
        yield pending_group, np.array([0, pending_group.num_rows])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(
    values: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType | None = None
) -> pa.Array:
    """Pack each list's raw bytes into a single value of ``arrow_type`` (binary by default)."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(arrow_type or pa.binary(), len(offsets) - 1, buffers)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into one binary value, which Spark transfers much faster than an array."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_rows(values: pa.Array, dtype: type) -> np.ndarray:
    """Unpack the output of :func:`pack_rows` into a matrix. Requires at least one row."""
    return get_bytes_and_offsets(values)[0].view(dtype).reshape(len(values), -1)
