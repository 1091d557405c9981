"""Tokenize texts using a vocabulary file from the ``tokenizers`` library.

Byte-pair encoding never merges across pre-tokenizer boundaries, and most words in a corpus repeat often.
Texts are therefore split at those boundaries, each distinct fragment is encoded once per worker, and the
token ids are reassembled with Arrow. The result is identical to encoding each text as a whole.
"""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trendspark.llm.arrays import (
    to_binary_array,
    slice_by_weight,
    lengths_to_offsets,
    get_bytes_and_offsets,
    iter_text_chunks,
)

CACHE_BYTES = 64 << 20
_CHUNK_BYTES = 4 << 20
_LIBRARY_CALL_BYTES = 16 << 10

# Word pattern used by vocabularies that drop whitespace and use end-of-word markers instead.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers whose output for a fragment does not depend on the surrounding text.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# UTF-8 lead bytes that cannot start a whitespace character. Non-ASCII whitespace starts with C2 or E1 to E3.
_IS_NON_WHITESPACE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])

EncodedChunks = Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder of {file_name}, or set TOKENIZER_DIR")
    return os.path.join(folder, file_name)


def make_batch_encoder(
    spark: SparkSession, vocab_path: str, eos_id: int
) -> Callable[[Iterable[pa.RecordBatch]], EncodedChunks]:
    """Build a task function that tokenizes each batch's ``text`` column into (rows, flat ids, offsets) chunks.

    ``eos_id`` is appended to each text's ids, and null texts are treated as empty. The vocabulary is read
    on the driver and broadcast, so executors do not need the file.
    """
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(vocab_path).read_text(encoding="utf-8")}
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> EncodedChunks:
        # Workers reuse a broadcast value across a job's tasks, so storing the encoder in it preserves its cache.
        worker_state = tokenizer_broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(worker_state["definition"])
        for rows, texts in iter_text_chunks(batches, most_bytes=_CHUNK_BYTES):
            ids, offsets = worker_state["encoder"].encode(texts)
            yield rows, np.insert(ids, offsets[1:], eos_id), offsets + np.arange(
                len(offsets)
            )

    return encode


class CachingEncoder:
    """A tokenizer that caches encoded fragments. The cache is cleared once it exceeds ``memo_bytes``."""

    def __init__(self, definition: str, memo_bytes: int = CACHE_BYTES):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._cuts_words = _supports_word_splitting(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = (
            np.uint16 if self._tokenizer.get_vocab_size() <= 1 << 16 else np.int32
        )
        self._memo_bytes = memo_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. ``texts`` must not contain nulls."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cuts_words:
            _mark_word_boundaries(data, is_boundary)
        bounds = np.flatnonzero(is_boundary)
        fragments = to_binary_array(data, bounds, pa.string()).dictionary_encode()
        ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(bounds, text_offsets)]
        return ids.values.to_numpy().astype(np.int32), offsets.astype(np.int64)

    def _ids_of(self, distinct_fragments: pa.Array) -> pa.ListArray:
        if self._fragments.nbytes + self._ids.nbytes > self._memo_bytes:
            self._forget()
        # Build the hash table from the chunk's fragments rather than from the cache, to keep it small.
        chunk_indices = (
            pc.index_in(self._fragments, value_set=distinct_fragments)
            .fill_null(-1)
            .to_numpy()
        )
        cache_hits = np.flatnonzero(chunk_indices >= 0)
        cache_indices = np.full(len(distinct_fragments), -1)
        cache_indices[chunk_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._fragments) + np.arange(
            len(cache_misses)
        )
        new_fragments = distinct_fragments.take(cache_misses)
        spans = slice_by_weight(
            pc.binary_length(new_fragments).to_numpy(), _LIBRARY_CALL_BYTES
        )
        self._ids = pa.concat_arrays(
            [self._ids, *(self._encode_each(new_fragments[span]) for span in spans)]
        )
        self._fragments = pa.concat_arrays([self._fragments, new_fragments])
        return self._ids.take(cache_indices)

    def _encode_each(self, fragments: pa.Array) -> pa.ListArray:
        strings = fragments.to_numpy(zero_copy_only=False).tolist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        offsets = lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64, len(ids))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), self._id_type, offsets[-1])
        )

    def _forget(self) -> None:
        self._fragments = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.from_numpy_dtype(self._id_type)))


def _mark_word_boundaries(data: np.ndarray, is_boundary: np.ndarray) -> None:
    """Add the splits that both supported pre-tokenizers always make to a mask of UTF-8 text boundaries, in place."""
    separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    separators = separators[
        _IS_NON_WHITESPACE[data[separators + 1]] & ~is_boundary[separators + 1]
    ]
    is_boundary[separators] = True
    # A space is part of the following word, but a newline is a separate fragment.
    is_boundary[separators[data[separators] == ord("\n")] + 1] = True
    before_punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_boundary[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True


def _supports_word_splitting(definition: dict) -> bool:
    """Return whether :func:`_mark_word_boundaries` is valid for this tokenizer. If not, texts are encoded whole."""
    normalizer = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    for token in definition["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n,.")
        ):
            return False
    match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return not normalizers
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            return pattern == _WORD_PATTERN and all(
                step in _LOCAL_NORMALIZERS for step in normalizers
            )
    return False
