"""Align the tokens of two tokenizers, A and B, and count the aligned token ID pairs across a corpus.

Alignments are products of sparse incidence matrices. Multiplying A's token-by-byte matrix by the transpose of B's gives
the *overlap links*. Their connected components are *groups*, which end at token boundaries shared by A and B.
Multiplying token-by-group by group-by-token gives the *group links*: all A-B pairs within a group. Indexing by token ID
instead counts these links without materializing them, so long spans with no shared boundary stay cheap.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.llm.arrays import (
    to_binary_array,
    slice_by_weight,
    lengths_to_offsets,
    lengths_to_parent_indices,
    get_bytes_and_offsets,
    iter_text_chunks,
)
from trendspark.llm.sorting import run_bounds, run_sums, stable_argsort
from trendspark.llm.sparse import Csr
from trendspark.llm.vocabularies import Vocabulary
from trendspark.models.sharing import share
from trendspark.sources.scratch import materialize

MAX_BROADCAST_PAIRS = 4_000_000
LINK_SCHEMA = (
    "doc_id bigint, group bigint, a_place bigint, b_place bigint, a_id int, b_id int"
)

_TOKEN_ID_COLUMNS = ("a_ids", "b_ids")
_ENCODE_BATCH_BYTES = 4 << 20
# Small enough for the incidence matrices to fit in one core's CPU cache.
_ALIGN_BATCH_BYTES = 32 << 10
_PAIRS_PER_AGGREGATION = 1 << 21
# Separator after an ID in formatted groups: between IDs of one tokenizer, between A and B, between groups, at the end.
_SEPARATORS = (",", "|", ";", "")


class Tokens(NamedTuple):
    """One tokenizer's flattened token ``ids`` for a batch of documents, with per-document ``offsets``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: Vocabulary

    def by_bytes(self) -> Csr:
        """Return the token-by-byte incidence matrix."""
        return Csr.of_spans(lengths_to_offsets(self.vocabulary.lengths[self.ids]))


class Alignment:
    """Alignment of two tokenizations of the same documents. They are concatenated, so matrices are block-diagonal."""

    def __init__(self, a: Tokens, b: Tokens):
        self.a, self.b = a, b
        self.overlaps = a.by_bytes() @ b.by_bytes().transposed()
        # A group starts at each A token that shares no overlapping B token with the previous A token.
        b_indices = self.overlaps.indices
        row_starts = self.overlaps.indptr[:-1]
        group_starts = np.flatnonzero(
            (b_indices[row_starts] != b_indices[row_starts - 1]) | (row_starts == 0)
        )
        self.a_groups = Csr.of_spans(np.append(group_starts, len(a.ids)))
        self.b_groups = Csr.of_spans(
            np.append(b_indices[row_starts[group_starts]], len(b.ids))
        )
        self.group_offsets = np.searchsorted(group_starts, a.offsets)

    def group_links(self) -> Iterator[tuple[int, Csr]]:
        """Yield the group links in chunks, as (index of the first A token, A-by-B link matrix)."""
        return self.a_groups.transposed().row_products(self.b_groups)

    def id_links(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield chunks of (document indices, pair keys, group link counts), one entry per document and linked ID pair.

        A pair key is ``a_id * n_b + b_id``, where ``n_b`` is the size of B's vocabulary.
        """
        n_a = len(self.a.vocabulary)
        n_b = len(self.b.vocabulary)
        keys = lengths_to_parent_indices(np.diff(self.a.offsets)) * n_a + self.a.ids
        order = stable_argsort(keys)
        bounds = run_bounds(keys[order])
        doc_indices, a_ids = np.divmod(keys[order[bounds[:-1]]], n_a)
        ids_by_groups = Csr.of_terms(
            bounds,
            self.a_groups.rows()[order],
            self.a_groups.data,
            self.a_groups.n_rows,
        )
        groups_by_ids = Csr.of_terms(
            self.b_groups.indptr, self.b.ids, self.b_groups.data, n_b
        )
        for first_row, product in ids_by_groups.row_products(groups_by_ids):
            rows = first_row + product.rows()
            yield doc_indices[rows], a_ids[rows] * n_b + product.indices, product.data

    def listings(self, labels: pa.Array) -> pa.Array:
        """Format each document's groups as ``a1,a2|b1;a3|b2,b3``. ``labels`` holds every ID with every separator."""
        a_bounds = self.a_groups.indptr
        b_bounds = self.b_groups.indptr
        label_indices = np.empty(len(self.a.ids) + len(self.b.ids), np.int64)
        label_indices[
            self.a_groups.indices + np.repeat(b_bounds[:-1], np.diff(a_bounds))
        ] = self.a.ids
        label_indices[
            self.b_groups.indices + np.repeat(a_bounds[1:], np.diff(b_bounds))
        ] = self.b.ids
        label_indices *= len(_SEPARATORS)
        doc_offsets = self.a.offsets + self.b.offsets
        label_indices[a_bounds[1:] + b_bounds[:-1] - 1] += 1
        label_indices[a_bounds[1:] + b_bounds[1:] - 1] += 2
        label_indices[doc_offsets[1:][np.diff(doc_offsets) > 0] - 1] += 1
        label_bytes, byte_offsets = get_bytes_and_offsets(labels.take(label_indices))
        return to_binary_array(label_bytes, byte_offsets[doc_offsets], pa.string())


class AlignedCorpus:
    """A corpus tokenized with two vocabulary files and materialized to shared storage.

    Each ``text`` is encoded in full, with one space prepended. Texts that are null, empty or fail to round-trip through
    either tokenizer get no tokens. Every row counts as a document, including duplicates and rows with a null ID. Extra
    columns are ignored, and empty input gives empty output. Memory scales with the longest text, not its link count.
    """

    def __init__(self, docs_df: DataFrame, a: str, b: str):
        self._spark = docs_df.sparkSession
        vocabularies = (Vocabulary(a), Vocabulary(b))
        self._vocabularies = share(self._spark, vocabularies)
        self._n_b = len(vocabularies[1])
        encoded_df = _encode(
            docs_df.select(F.col("doc_id").cast("long"), "text"), self._vocabularies
        )
        self._encoded = materialize(
            encoded_df.withColumn("row", F.monotonically_increasing_id()), "token-ids"
        )

    def links(self, whole_groups: bool = True) -> DataFrame:
        """Return one row per link with ``doc_id``, ``group``, and each token's position and ID. Indices are zero-based.

        If ``whole_groups`` is false, only overlapping tokens are linked, and ``shared_bytes`` gives the overlap size.
        """
        vocabularies = self._vocabularies

        def emit_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, alignment in _iter_alignments(batches, vocabularies):
                doc_indices = lengths_to_parent_indices(np.diff(alignment.a.offsets))
                groups = alignment.a_groups.rows()
                for first_row, links in (
                    alignment.group_links()
                    if whole_groups
                    else [(0, alignment.overlaps)]
                ):
                    a_indices = first_row + links.rows()
                    b_indices = links.indices
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"].take(doc_indices[a_indices]),
                            "group": groups[a_indices]
                            - alignment.group_offsets[doc_indices[a_indices]],
                            "a_place": a_indices
                            - alignment.a.offsets[doc_indices[a_indices]],
                            "b_place": b_indices
                            - alignment.b.offsets[doc_indices[a_indices]],
                            "a_id": alignment.a.ids[a_indices].astype(np.int32),
                            "b_id": alignment.b.ids[b_indices].astype(np.int32),
                            "shared_bytes": links.data,
                        }
                    )

        links_df = self._encoded.mapInArrow(
            emit_links, f"{LINK_SCHEMA}, shared_bytes bigint"
        )
        return links_df.drop("shared_bytes") if whole_groups else links_df

    @cached_property
    def pair_counts(self) -> DataFrame:
        """Document frequency (``n_docs``) of each (``a_id``, ``b_id``) pair that has a group link.

        ``is_best`` flags the pair with the highest document frequency for each ``a_id``, including ties.
        """
        vocabularies = self._vocabularies

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = (
                keys
                for _, alignment in _iter_alignments(batches, vocabularies)
                for _, keys, _ in alignment.id_links()
            )
            for pair_keys, n_docs in _iter_value_counts(chunks):
                yield pa.record_batch(
                    {**_id_columns(pair_keys, vocabularies), "n_docs": n_docs}
                )

        partial_counts_df = self._encoded.mapInArrow(
            count_pairs, "a_id int, b_id int, n_docs bigint"
        )
        counts_df = partial_counts_df.groupBy("a_id", "b_id").agg(
            F.sum("n_docs").alias("n_docs")
        )
        # Each window partition is bounded by the size of B's vocabulary.
        is_best = F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id"))
        return materialize(counts_df.withColumn("is_best", is_best), "pair-counts")

    def report(self, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
        """Summarize each document: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_overlaps``, link stats and ``groups``.

        ``n_links`` counts group links, ``n_best`` counts those whose pair is flagged ``is_best``, and ``count_sum`` sums
        the document frequency of each link's pair. The ``max_broadcast_pairs`` most frequent pairs, which include all
        hot keys, are broadcast. Any remaining pairs are joined.
        """
        counts_df = self.pair_counts
        vocabularies = self._vocabularies
        top_pairs = (
            counts_df.orderBy(F.desc("n_docs"), "a_id", "b_id")
            .limit(max_broadcast_pairs)
            .toArrow()
        )
        pair_index = share(self._spark, _PairCountIndex(top_pairs, self._n_b))

        def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            labels = _id_labels(max(map(len, vocabularies.value)))
            for batch, alignment in _iter_alignments(batches, vocabularies):
                totals = np.zeros((3, batch.num_rows), np.int64)
                totals[1:] = [
                    batch[name].fill_null(0).to_numpy()
                    for name in ("n_best", "count_sum")
                ]
                for doc_indices, pair_keys, n_links in alignment.id_links():
                    (n_docs, is_best), bounds = pair_index.value.look_up(
                        pair_keys
                    ), run_bounds(doc_indices)
                    totals[:, doc_indices[bounds[:-1]]] += run_sums(
                        [n_links, n_links * is_best, n_links * n_docs], bounds
                    )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_a": np.diff(alignment.a.offsets),
                        "n_b": np.diff(alignment.b.offsets),
                        "n_groups": np.diff(alignment.group_offsets),
                        "n_overlaps": np.diff(
                            alignment.overlaps.indptr[alignment.a.offsets]
                        ),
                        **dict(zip(("n_links", "n_best", "count_sum"), totals)),
                        "groups": alignment.listings(labels),
                    }
                )

        if top_pairs.num_rows < max_broadcast_pairs:
            docs_df = self._encoded.withColumns(
                dict.fromkeys(("n_best", "count_sum"), F.lit(0))
            )
        else:
            docs_df = self._encoded.join(
                self._support_beyond(pair_index), "row", "left"
            )
        bigint_columns = (
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_overlaps",
            "n_links",
            "n_best",
            "count_sum",
        )
        return docs_df.mapInArrow(
            summarize,
            ", ".join(
                [*(f"{name} bigint" for name in bigint_columns), "groups string"]
            ),
        )

    def _support_beyond(self, pair_index: Broadcast) -> DataFrame:
        """Compute ``n_best`` and ``count_sum`` per document for the pairs missing from the broadcast index."""
        vocabularies = self._vocabularies

        def emit_rare_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, alignment in _iter_alignments(batches, vocabularies):
                for doc_indices, pair_keys, n_links in alignment.id_links():
                    is_rare = pair_index.value.look_up(pair_keys)[0] == 0
                    ids = _id_columns(pair_keys[is_rare], vocabularies)
                    yield pa.record_batch(
                        {
                            "row": batch["row"].take(doc_indices[is_rare]),
                            **ids,
                            "n_links": n_links[is_rare],
                        }
                    )

        rare_pairs_df = self._encoded.mapInArrow(
            emit_rare_pairs, "row bigint, a_id int, b_id int, n_links bigint"
        )
        n_best, count_sum = (
            F.sum(F.col("n_links") * F.col(name).cast("long"))
            for name in ("is_best", "n_docs")
        )
        joined_df = rare_pairs_df.join(self.pair_counts, ["a_id", "b_id"])
        return joined_df.groupBy("row").agg(
            n_best.alias("n_best"), count_sum.alias("count_sum")
        )


class _PairCountIndex:
    """Lookup table of pair counts, sorted by pair key for binary search."""

    def __init__(self, counts: pa.Table, n_b: int):
        a_ids, b_ids, n_docs, is_best = (column.to_numpy() for column in counts.columns)
        pair_keys = a_ids.astype(np.int64) * n_b + b_ids
        order = np.argsort(pair_keys)
        self._pairs = np.append(pair_keys[order], np.iinfo(np.int64).max)
        self._support = np.append(2 * n_docs[order] + is_best[order], 0)

    def look_up(self, pair_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``n_docs`` and ``is_best`` for each pair key, or zeros if the key is missing."""
        indices = np.searchsorted(self._pairs, pair_keys)
        packed = self._support[indices] * (self._pairs[indices] == pair_keys)
        return packed >> 1, packed & 1


def _encode(docs_df: DataFrame, vocabularies: Broadcast) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches, most_bytes=_ENCODE_BATCH_BYTES):
            prefixed_texts = pc.binary_replace_slice(texts, 0, 0, " ")
            ids, offsets, is_lossless = zip(
                *(
                    vocabulary.encode(prefixed_texts)
                    for vocabulary in vocabularies.value
                )
            )
            is_valid = (
                is_lossless[0]
                & is_lossless[1]
                & (pc.binary_length(texts).to_numpy() > 0)
            )
            columns = [
                to_binary_array(
                    token_ids[np.repeat(is_valid, lengths)].astype(vocabulary.id_type),
                    lengths_to_offsets(lengths * is_valid),
                )
                for token_ids, lengths, vocabulary in zip(
                    ids, np.diff(offsets), vocabularies.value
                )
            ]
            yield pa.record_batch(
                [batch["doc_id"], *columns], ["doc_id", *_TOKEN_ID_COLUMNS]
            )

    return docs_df.mapInArrow(encode, "doc_id bigint, a_ids binary, b_ids binary")


def _iter_alignments(
    batches: Iterator[pa.RecordBatch], vocabularies: Broadcast
) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
    def unpack_tokens(packed: pa.Array, vocabulary: Vocabulary) -> Tokens:
        id_bytes, offsets = get_bytes_and_offsets(packed)
        return Tokens(
            id_bytes.view(vocabulary.id_type).astype(np.int64),
            offsets // vocabulary.id_type.itemsize,
            vocabulary,
        )

    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch[_TOKEN_ID_COLUMNS[0]]).to_numpy(), _ALIGN_BATCH_BYTES
        ):
            chunk = batch[row_slice]
            yield chunk, Alignment(
                *map(
                    unpack_tokens,
                    chunk.select(_TOKEN_ID_COLUMNS).columns,
                    vocabularies.value,
                )
            )


def _iter_value_counts(
    chunks: Iterator[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial (distinct values, counts) aggregates, flushing whenever the buffer fills to bound memory use."""
    buffer, n_buffered = [], 0
    for values in chunks:
        buffer.append(values)
        n_buffered += len(values)
        if n_buffered >= _PAIRS_PER_AGGREGATION:
            yield np.unique(np.concatenate(buffer), return_counts=True)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.unique(np.concatenate(buffer), return_counts=True)


def _id_columns(
    pair_keys: np.ndarray, vocabularies: Broadcast
) -> dict[str, np.ndarray]:
    a_ids, b_ids = np.divmod(pair_keys, len(vocabularies.value[1]))
    return {"a_id": a_ids.astype(np.int32), "b_id": b_ids.astype(np.int32)}


def _id_labels(n_ids: int) -> pa.Array:
    ids = pa.array(np.repeat(np.arange(n_ids), len(_SEPARATORS))).cast(pa.string())
    separators = pa.array(_SEPARATORS).take(np.tile(np.arange(len(_SEPARATORS)), n_ids))
    return pc.binary_join_element_wise(ids, separators, "")
