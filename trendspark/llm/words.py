"""Vectorized word splitting and shingling, using 64-bit hashes that are stable across machines."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trendspark.llm.arrays import lengths_to_offsets, concat_ranges, mix64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened non-empty words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        (words, offsets)
        if non_empty.all()
        else (words.filter(non_empty), lengths_to_offsets(non_empty)[offsets])
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the hash of each word. Only distinct words are converted to Python objects."""
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``shingle_size``-word shingles, in order, and per-text offsets.

    A shorter text produces a single shingle of all its words, and a text with no words produces none.
    """
    word_counts = np.diff(offsets)
    # Zero padding after each text stops shingles from crossing into the next text and fills out short ones.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], shingle_size), 0)
    n_windows = len(padded) - shingle_size + 1
    window_hashes = padded[:n_windows].copy()
    for shift in range(1, shingle_size):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += padded[shift : shift + n_windows]
    n_shingles = np.maximum(word_counts - shingle_size + 1, np.minimum(word_counts, 1))
    starts = offsets[:-1] + shingle_size * np.arange(len(word_counts))
    return mix64(window_hashes[concat_ranges(starts, n_shingles)]), lengths_to_offsets(
        n_shingles
    )


def distinct_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct values in ascending order, and per-text offsets."""
    values = values.copy()
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles after ASCII lowercasing, as sorted hashes with offsets."""
    words, offsets = split_words(pc.ascii_lower(texts))
    return distinct_per_text(*hash_shingles(hash_words(words), offsets, shingle_size))
