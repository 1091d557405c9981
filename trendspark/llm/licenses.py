"""License detection using MinHash LSH over overlapping windows, with candidates verified by containment.

A template matches if a text span at most 25% longer than the template contains a given fraction of its
distinct shingles. Templates are grouped by length, and each group's windows overlap enough that every such
span fits within one window. This gives a lower bound on the Jaccard similarity of window and template, and
each group uses enough bands to make a collision at that bound almost certain.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.arrays import (
    to_binary_array,
    concat_ranges,
    get_bytes_and_offsets,
    iter_text_chunks,
)
from trendspark.llm.license_templates import COMMON_LICENSES, LICENSE_FIELDS, Template
from trendspark.llm.words import hash_shingles, hash_words, split_words

MAX_CATALOGUE_CHARACTERS = 16 << 20
MAX_TEMPLATES = 10_000

_MAX_SPAN_RATIO = 1.25
_FILTER_SLOTS = 1 << 20
_SHINGLES_PER_BATCH = 256
# Lowercases ASCII letters and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = np.array(
    [
        code if code > 127 or chr(code).isalnum() else 32
        for code in bytes(range(256)).lower()
    ],
    np.uint8,
)


@dataclass(frozen=True)
class ScanSettings:
    """Scan parameters: ``containment`` is the match threshold and ``miss_chance`` bounds the false-negative rate."""

    shingle_words: int = 3
    containment: float = 0.8
    hashes_per_band: int = 2
    miss_chance: float = 1e-6


class Match(NamedTuple):
    """A verified match: the template's catalogue index, its containment score and the matched word range."""

    license: str
    template: int
    containment: float
    first_word: int
    end_word: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_LICENSES + LICENSE_FIELDS,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Scan each row's full ``text`` and return ``doc_id``, sorted ``licenses`` and ``matches`` in text order.

    Matching ignores case, punctuation and line breaks. When matches overlap, only the best-scoring one is kept,
    so a notice never yields two versions of a license. Null and empty texts have no matches. Duplicate rows and
    null ids are preserved, other columns are ignored, and empty input returns no rows. The catalogue is shipped
    to every task, so no text is shuffled.
    """
    if (
        len(templates) > MAX_TEMPLATES
        or sum(len(text) for _, text in templates) > MAX_CATALOGUE_CHARACTERS
    ):
        raise ValueError(
            "the catalogue is too large to send to every task; scan for it in parts"
        )
    catalogue = Catalogue(templates, settings)
    field_types = pa.string(), pa.int32(), pa.float64(), pa.int64(), pa.int64()
    matches_type = pa.list_(pa.struct(list(zip(Match._fields, field_types))))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "matches": pa.array(catalogue.matches(texts), matches_type),
                }
            )

    match_ddl = "struct<license: string, template: int, containment: double, first_word: bigint, end_word: bigint>"
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    scanned = texts.mapInArrow(
        scan_batches, f"doc_id bigint, matches array<{match_ddl}>"
    )
    return scanned.select(
        "doc_id",
        F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


class Catalogue:
    """Matcher for templates of any length. One shorter than a shingle is indexed as a single, narrower shingle."""

    def __init__(self, templates: Sequence[Template], settings: ScanSettings):
        _, offsets = _tokenize_and_hash(
            pa.array([template.text for template in templates], pa.string())
        )
        widths = np.minimum(np.diff(offsets), settings.shingle_words)
        if not templates or not widths.all():
            raise ValueError("give one template or more, each with a word")
        self._parts = []
        for width in np.unique(widths)[::-1].tolist():
            template_ids = np.flatnonzero(widths == width).tolist()
            index = TemplateIndex(
                [templates[i] for i in template_ids],
                replace(settings, shingle_words=width),
            )
            self._parts.append((template_ids, index))

    def matches(self, texts: pa.Array) -> list[list[Match]]:
        """Return the matches for each text. Where matches overlap, those with wider shingles take precedence."""
        matches_by_text = [[] for _ in range(len(texts))]
        covered_words = defaultdict(set)
        for template_ids, index in self._parts:
            for text_idx, matches in enumerate(index.matches(texts)):
                for match in matches:
                    word_range = range(match.first_word, match.end_word)
                    if covered_words[text_idx].isdisjoint(word_range):
                        covered_words[text_idx].update(word_range)
                        matches_by_text[text_idx].append(
                            match._replace(template=template_ids[match.template])
                        )
        return [
            sorted(matches, key=lambda match: match.first_word)
            for matches in matches_by_text
        ]


class TemplateIndex:
    """LSH index over templates that each have at least one shingle."""

    def __init__(self, templates: Sequence[Template], settings: ScanSettings):
        self._settings = settings
        self._licenses = [template.license for template in templates]
        word_hashes, offsets = _tokenize_and_hash(
            pa.array([template.text for template in templates], pa.string())
        )
        if not templates or np.diff(offsets).min() < settings.shingle_words:
            raise ValueError(
                f"give one template or more, each of at least {settings.shingle_words} words"
            )
        shingles, offsets = hash_shingles(word_hashes, offsets, settings.shingle_words)
        self._sets = [
            np.unique(template_shingles)
            for template_shingles in np.split(shingles, offsets[1:-1])
        ]
        self._needed = [
            math.ceil(round(settings.containment * len(shingle_set), 9))
            for shingle_set in self._sets
        ]
        self._stretches = (
            np.ceil(_MAX_SPAN_RATIO * np.diff(offsets)).astype(int).tolist()
        )

        ids_by_stride = defaultdict(list)
        for template_id, max_span in enumerate(self._stretches):
            ids_by_stride[1 << (max_span - 1).bit_length()].append(template_id)
        self._groups = [
            _WindowGroup(
                stride,
                {i: (self._sets[i], self._needed[i]) for i in template_ids},
                settings,
            )
            for stride, template_ids in ids_by_stride.items()
        ]
        self._maybe_known = np.zeros(_FILTER_SLOTS, bool)
        self._maybe_known[_filter_slots(shingles)] = True

    def matches(self, texts: pa.Array) -> list[list[Match]]:
        """Return the matches for each text."""
        shingles, offsets = hash_shingles(
            *_tokenize_and_hash(texts), self._settings.shingle_words
        )
        filter_hits = np.flatnonzero(self._maybe_known[_filter_slots(shingles)])
        matches = defaultdict(set)
        for group in self._groups:
            for text_idx, start, stop in group.windows(shingles, offsets, filter_hits):
                for template_id in group.retrieve(shingles[start:stop]):
                    matches[text_idx].update(
                        self._confirm(
                            template_id,
                            shingles[start:stop],
                            start - int(offsets[text_idx]),
                        )
                    )
        return [
            self._best_supported(matches[i]) if i in matches else []
            for i in range(len(texts))
        ]

    def _confirm(
        self, template_id: int, window: np.ndarray, window_offset: int
    ) -> Iterator[Match]:
        """Verify a candidate template by counting its distinct shingles exactly in a span slid over the window."""
        shingle_set = self._sets[template_id]
        hits = np.flatnonzero(_isin_sorted(window, shingle_set))
        positions = (window_offset + hits).tolist()
        shingles = window[hits].tolist()
        counts, left = Counter(), 0
        for position, shingle in zip(positions, shingles):
            counts[shingle] += 1
            while (
                position - positions[left] >= self._stretches[template_id]
                or counts[shingles[left]] > 1
            ):
                counts[shingles[left]] -= 1
                if not counts[shingles[left]]:
                    del counts[shingles[left]]
                left += 1
            if len(counts) >= self._needed[template_id]:
                end = position + self._settings.shingle_words
                yield Match(
                    self._licenses[template_id],
                    template_id,
                    len(counts) / len(shingle_set),
                    positions[left],
                    end,
                )

    def _best_supported(self, matches: set[Match]) -> list[Match]:
        """Resolve overlaps by keeping the highest-scoring match, scored as matched shingles - 2 * missing shingles."""
        selected, covered_words = [], set()
        for match in sorted(
            matches,
            key=lambda m: (len(self._sets[m.template]) * (2 - 3 * m.containment), m),
        ):
            word_range = range(match.first_word, match.end_word)
            if covered_words.isdisjoint(word_range):
                covered_words.update(word_range)
                selected.append(match)
        return sorted(selected, key=lambda match: match.first_word)


class _WindowGroup:
    """LSH band index for templates whose spans fit in ``stride``. Windows are two strides long and overlap by half."""

    def __init__(
        self,
        stride: int,
        templates: dict[int, tuple[np.ndarray, int]],
        settings: ScanSettings,
    ):
        shingle_sets, min_hits = zip(*templates.values())
        self._stride = stride
        self._fewest_needed = min(min_hits)
        self._vocabulary = np.unique(np.concatenate(shingle_sets))
        min_jaccard = min(
            count / (2 * stride + len(shingles) - count)
            for shingles, count in zip(shingle_sets, min_hits)
        )
        n_bands = math.ceil(
            math.log(settings.miss_chance, 1 - min_jaccard**settings.hashes_per_band)
        )
        shape = settings.hashes_per_band, n_bands
        self._multipliers = np.random.default_rng(stride).integers(
            1 << 64, size=shape, dtype=np.uint64
        ) | np.uint64(1)
        keys = np.concatenate([self._band_keys(shingles) for shingles in shingle_sets])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = np.repeat(list(templates), n_bands)[order]

    def windows(
        self, shingles: np.ndarray, offsets: np.ndarray, filter_hits: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield (text index, start, stop) for each window with enough template shingles to possibly match."""
        hits = filter_hits[_isin_sorted(shingles[filter_hits], self._vocabulary)]
        text_starts = offsets[np.searchsorted(offsets, hits, side="right") - 1]
        aligned = hits - (hits - text_starts) % self._stride
        starts, counts = np.unique(
            np.append(aligned, aligned[aligned > text_starts] - self._stride),
            return_counts=True,
        )
        starts = starts[counts >= self._fewest_needed]
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        yield from np.column_stack(
            [
                text_indices,
                starts,
                np.minimum(starts + 2 * self._stride, offsets[text_indices + 1]),
            ]
        ).tolist()

    def retrieve(self, window: np.ndarray) -> list[int]:
        """Return the ids of templates that collide with the window in at least one band."""
        keys = np.sort(self._band_keys(window))
        starts = np.searchsorted(self._keys, keys)
        ends = np.searchsorted(self._keys, keys, side="right")
        return np.unique(self._owners[concat_ranges(starts, ends - starts)]).tolist()

    def _band_keys(self, shingles: np.ndarray) -> np.ndarray:
        # Shingles are already hashed, so an odd multiplier is effectively a random permutation.
        chunks = (
            shingles[start : start + _SHINGLES_PER_BATCH]
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH)
        )
        return np.min(
            [
                (chunk[:, None, None] * self._multipliers).min(axis=0)
                for chunk in chunks
            ],
            axis=0,
        ).sum(axis=0)


def _tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    normalized = _NORMALIZATION_TABLE[data]
    # In UTF-8, typographic quotes, dashes and spaces start with E2 80; no-break spaces and symbols like © with C2.
    lead_positions = np.flatnonzero(data == 0xE2)
    normalized[
        lead_positions[data[lead_positions + 1] == 0x80, None] + np.arange(3)
    ] = ord(" ")
    normalized[np.flatnonzero(data == 0xC2)[:, None] + np.arange(2)] = ord(" ")
    words, word_offsets = split_words(to_binary_array(normalized, offsets, pa.string()))
    return hash_words(words), word_offsets


def _filter_slots(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & (_FILTER_SLOTS - 1)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
