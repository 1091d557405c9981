"""Language-agnostic text statistics for distinguishing prose from low-quality content."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trendspark.llm.arrays import lengths_to_parent_indices, get_bytes_and_offsets
from trendspark.llm.words import (
    distinct_per_text,
    hash_shingles,
    hash_words,
    split_words,
)

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "separators": b"|/\\_-=~",
    "symbols": b"#$%&*+@^`",
    "brackets": b"<>[]{}()",
    "non_ascii": bytes(range(128, 256)),
}
STATISTIC_NAMES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_words",
    "long_words",
    "words_without_letters",
    "words_ending_in_symbols",
    "doubled_words",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
)


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_BYTE_CLASS_MATRIX = np.stack(
    [_build_byte_mask(members) for members in _BYTE_CLASSES.values()], axis=1
).astype(np.float64)
_IS_LETTER = _build_byte_mask(
    string.ascii_letters.encode() + _BYTE_CLASSES["non_ascii"]
)
_IS_TYPICAL_WORD_END = _IS_LETTER | _build_byte_mask(b".,;:")


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of :data:`STATISTIC_NAMES` per full text. Most are fractions; an empty text yields all zeros."""
    text_bytes, text_bounds = get_bytes_and_offsets(texts)
    byte_counts = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(text_bytes, text_bounds[1:-1])
        ]
    )
    byte_fractions = (
        byte_counts @ _BYTE_CLASS_MATRIX / np.maximum(np.diff(text_bounds), 1)[:, None]
    )

    words, offsets = split_words(texts)
    n_words = np.diff(offsets)
    hashes = hash_words(words)
    word_bytes, word_bounds = get_bytes_and_offsets(words)
    lengths = np.diff(word_bounds)
    first_bytes = word_bytes[word_bounds[:-1]]
    last_bytes = word_bytes[word_bounds[1:] - 1]
    text_indices = lengths_to_parent_indices(n_words)
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            text_indices, weights=values, minlength=len(texts)
        ) / np.maximum(n_words, 1)

    lines = pc.split_pattern(texts, "\n")
    line_offsets = lines.offsets.to_numpy()
    return np.column_stack(
        [
            byte_fractions,
            np.log1p(n_words),
            np.log1p(average_over_words(lengths)),
            np.log1p(n_words / np.diff(line_offsets)),
            average_over_words(lengths <= 3),
            average_over_words(lengths >= 16),
            average_over_words(~_IS_LETTER[first_bytes] & ~_IS_LETTER[last_bytes]),
            average_over_words(~_IS_TYPICAL_WORD_END[last_bytes]),
            average_over_words(repeats_previous),
            _duplicate_fraction(hashes, offsets),
            _duplicate_fraction(*hash_shingles(hashes, offsets, 3)),
            _duplicate_fraction(hash_words(lines.flatten()), line_offsets),
        ]
    )


def _duplicate_fraction(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.diff(offsets)
    return (counts - np.diff(distinct_per_text(values, offsets)[1])) / np.maximum(
        counts, 1
    )
