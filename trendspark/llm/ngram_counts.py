"""Exact Kneser-Ney counts over a full corpus, with one shuffle per n-gram order.

Each task counts the highest-order n-grams in its texts and hash-partitions them into shards. Each shard aggregates
and writes its counts, then sends every n-gram's suffix and context contributions to the shards of the next lower
order. N-grams are partitioned by their full hash and pre-aggregated before the shuffle, so neither a very frequent
word nor a context with many followers causes skew. No pruning is applied.

One Spark row per n-gram would shuffle about ten times the corpus size, so n-grams are sent as compressed payloads.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.arrays import to_binary_array, concat_ranges, iter_text_chunks
from trendspark.llm.hash_arrays import HashTable, Shard
from trendspark.llm.sorting import (
    combine_hashes,
    iter_key_runs,
    run_bounds,
    run_sums,
    stable_argsort,
)
from trendspark.llm.words import hash_words, split_words
from trendspark.models.sharing import share

# Indices of the per-n-gram counts. COUNT is the continuation count (distinct preceding words). For the n-gram as a
# context, TOTAL is the summed count of its extensions, and FOLLOWERS is how many have a count of 1, 2 and 3 or more.
# Highest-order n-grams store only OCCURRENCES, which doubles as their COUNT.
COUNT = 0
TOTAL = 1
FOLLOWERS = slice(2, 5)
OCCURRENCES = -1
N_COUNTS = 6

MAX_CODES = (1 << 20) - 1

_START, _END = np.uint64(1), np.uint64(2)
_CHUNK_BYTES = 4 << 20
_RELAYED_AT_ONCE = 1 << 19
_SLOT_SHIFT = np.uint64(42)
_PAYLOAD_SCHEMA = "shard int, n_grams int, item_bytes int, planes binary, rare binary"


class Grams(NamedTuple):
    """A batch of n-grams, one per column. ``words`` has a row per position and ``counts`` a row per count type."""

    words: np.ndarray
    counts: np.ndarray

    def merged(self) -> "Grams":
        """Return the distinct n-grams with their counts summed, sorted by hash."""
        hashes = combine_hashes(self.words)
        order = np.argsort(hashes)
        bounds = run_bounds(hashes[order])
        sums = np.stack(
            [run_sums(count_row[order], bounds) for count_row in self.counts]
        )
        return Grams(self.words.take(order[bounds[:-1]], axis=1), sums)

    def shortened(self) -> "Grams":
        """Return the suffix and context contributions of these distinct, fully aggregated n-grams.

        Most n-grams are singletons, which can be inferred from their context's own occurrences. Only the others emit a
        context contribution, with an extra count of the context occurrences they account for. Contexts made of start
        tokens have no occurrences, so all of their extensions contribute.
        """
        counts = self.counts[COUNT]
        occurrences = self.counts[OCCURRENCES]
        n = self.words.shape[1]
        emit_indices = np.flatnonzero((occurrences > 1) | (self.words[-2] == _START))
        contributions = np.zeros((N_COUNTS + 1, n + len(emit_indices)), np.int64)
        to_suffix = contributions[:-1, :n]
        to_context = contributions[:-1, n:]
        emitted = counts[emit_indices]
        to_suffix[COUNT], to_suffix[OCCURRENCES] = counts > 0, occurrences
        to_context[TOTAL], to_context[FOLLOWERS] = emitted, (
            emitted == 1,
            emitted == 2,
            emitted > 2,
        )
        contributions[-1, n:] = occurrences[emit_indices]
        return Grams(
            np.hstack([self.words[1:], self.words[:-1, emit_indices]]), contributions
        ).merged()

    def completed(self) -> "Grams":
        """Finalize merged :meth:`shortened` output by adding a singleton follower per unaccounted occurrence."""
        counts = self.counts[:-1]
        accounted = self.counts[-1]
        counts[[TOTAL, FOLLOWERS.start]] += np.maximum(
            counts[OCCURRENCES] - accounted, 0
        )
        return Grams(self.words, counts)


def build_token_stream(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts as a flat hash array, the token positions in it, and the token count of each text.

    Each text is encoded as ``order - 1`` start tokens, its ASCII-lowercased words, and an end token.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    starts = offsets[:-1] + order * np.arange(len(texts)) + order - 1
    stream = np.full(len(words) + order * len(texts), _START)
    stream[concat_ranges(starts, n_words)] = hash_words(words)
    stream[starts + n_words] = _END
    return stream, concat_ranges(starts, n_words + 1), n_words + 1


def find_frequent_words(docs: DataFrame) -> np.ndarray:
    """Return the hashes of up to ``MAX_CODES`` words in ``docs``, most frequent first."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ngrams in _extract_ngrams(1, batches):
            yield pa.record_batch(
                {"word": ngrams.words[0].view(np.int64), "n": ngrams.counts[COUNT]}
            )

    counts = (
        docs.select("text")
        .mapInArrow(count_words, "word bigint, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    return (
        counts.orderBy(F.desc("n"))
        .limit(MAX_CODES)
        .select("word")
        .toArrow()["word"]
        .to_numpy()
        .view(np.uint64)
    )


def count_ngrams(
    docs: DataFrame,
    tables: Sequence[HashTable],
    frequent_words: np.ndarray,
    fan_out: int,
) -> None:
    """Count the n-grams in ``text`` and write every shard of ``tables``, one table per order starting at 1.

    ``frequent_words`` are dictionary-encoded for the shuffle and do not affect the counts. A task splits its n-grams
    into at most ``fan_out`` payloads. With more shards than that, the shuffle takes several hops to avoid tiny payloads.
    """
    codec = share(docs.sparkSession, NgramCodec(frequent_words))
    df = docs.select("text")
    produce = partial(_extract_ngrams, len(tables))
    for order, table in reversed(list(enumerate(tables, start=1))):
        width = 1 if order == len(tables) else N_COUNTS + 1
        for span in _hop_spans(table.n_shards, fan_out):
            payloads = df.mapInArrow(
                partial(_encode_payloads, produce, codec, table, span), _PAYLOAD_SCHEMA
            )
            df = _partition_by_shard(payloads, table.n_shards)
            produce = partial(
                _relay_payloads if span > 1 else _decode_payloads, codec, order, width
            )
        produce = partial(_store, produce, table)
    df.mapInArrow(produce, _PAYLOAD_SCHEMA).write.format("noop").mode("append").save()


class NgramCodec:
    """Lossless n-gram codec that encodes frequent words by rank and compresses the result as byte planes."""

    def __init__(self, frequent_words: np.ndarray):
        # Code 0 is reserved for rare words, whose hashes are sent in full.
        self._words = np.append(np.uint64(0), frequent_words)
        self._slots = None

    def pack(self, ngrams: Grams, shards: np.ndarray) -> pa.RecordBatch:
        """Encode the n-grams as one payload per target shard."""
        if self._slots is None:
            self._slots = np.zeros(1 << 64 - int(_SLOT_SHIFT), np.uint32)
            used_slots, slot_codes = np.unique(
                self._words >> _SLOT_SHIFT, return_index=True
            )
            self._slots[used_slots] = slot_codes
        codes = self._slots.take((ngrams.words >> _SLOT_SHIFT).view(np.int64))
        codes *= self._words.take(codes) == ngrams.words
        order = stable_argsort(shards * (MAX_CODES + 1) + codes[0])
        bounds = run_bounds(shards[order])
        codes = codes.take(order, axis=1)
        rare_idx, positions = np.nonzero(codes.T == 0)
        dtype = np.promote_types(
            np.uint32, np.min_scalar_type(ngrams.counts.max(initial=0))
        )
        items = np.vstack([codes, ngrams.counts.astype(dtype).take(order, axis=1)])
        planes = (
            items.view(np.uint8).reshape(*items.shape, dtype.itemsize).swapaxes(1, 2)
        )
        packed = [
            pa.compress(planes[..., start:stop].copy(), "zstd", asbytes=True)
            for start, stop in pairwise(bounds)
        ]
        return pa.record_batch(
            {
                "shard": shards[order[bounds[:-1]]].astype(np.int32),
                "n_grams": np.diff(bounds).astype(np.int32),
                "item_bytes": np.full(len(packed), dtype.itemsize, np.int32),
                "planes": pa.array(packed, pa.binary()),
                "rare": to_binary_array(
                    ngrams.words[positions, order[rare_idx]],
                    np.searchsorted(rare_idx, bounds),
                ),
            }
        )

    def unpack(self, payload: dict, order: int, width: int) -> Grams:
        """Decode one payload of n-grams with ``order`` words and ``width`` counts each."""
        shape = order + width, payload["item_bytes"], payload["n_grams"]
        planes = np.frombuffer(
            pa.decompress(payload["planes"], np.prod(shape), "zstd"), np.uint8
        ).reshape(shape)
        items = np.stack(list(planes.swapaxes(0, 1)), axis=2).view(
            f"u{payload['item_bytes']}"
        )[..., 0]
        words = self._words.take(items[:order].astype(np.int64))
        words.T[items[:order].T == 0] = np.frombuffer(payload["rare"], np.uint64)
        return Grams(words, items[order:])


Producer = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, Grams]]]
"""Maps a task's input to chunks of merged n-grams, each with an id: its shard, or any distinguishing integer."""


def _extract_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, Grams]]:
    for _, texts in iter_text_chunks(batches, most_bytes=_CHUNK_BYTES):
        stream, positions, _ = build_token_stream(texts, order)
        words = np.stack([stream[positions - lag] for lag in reversed(range(order))])
        yield int(stream.sum()) >> 1, Grams(
            words, np.ones((1, len(positions)), np.int64)
        ).merged()


def _hop_spans(n_shards: int, fan_out: int) -> list[int]:
    """Return the size of the shard ranges that each shuffle hop routes to."""
    spans = [1]
    while spans[0] * fan_out < n_shards:
        spans.insert(0, spans[0] * fan_out)
    return spans


def _encode_payloads(
    produce: Producer,
    codec: Broadcast,
    table: HashTable,
    span: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode each chunk as one payload per range of ``span`` shards. The chunk id selects the shard in the range."""
    for chunk_id, ngrams in produce(batches):
        range_starts = table.shards_of(combine_hashes(ngrams.words)) // span * span
        yield codec.value.pack(
            ngrams,
            range_starts + chunk_id % np.minimum(span, table.n_shards - range_starts),
        )


def _partition_by_shard(payloads: DataFrame, n_shards: int) -> DataFrame:
    """Repartition to one partition per shard, adding empty payloads so that shards without n-grams are written too."""
    empty_df = payloads.sparkSession.range(n_shards, numPartitions=1).select(
        F.col("id").cast("int").alias("shard")
    )
    payloads = payloads.unionByName(empty_df, allowMissingColumns=True)
    return payloads.repartitionById(n_shards, "shard").sortWithinPartitions("shard")


def _decode_payloads(
    codec: Broadcast, order: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, Grams]]:
    empty = Grams(np.empty((order, 0), np.uint64), np.empty((width, 0), np.uint32))
    for (shard,), runs in groupby(
        iter_key_runs(batches, "shard"), key=lambda run: run[0]
    ):
        payloads = (
            payload
            for _, batch in runs
            for payload in batch.to_pylist()
            if payload["n_grams"]
        )
        yield shard, _concat_ngrams(
            [
                empty,
                *(codec.value.unpack(payload, order, width) for payload in payloads),
            ]
        ).merged()


def _relay_payloads(
    codec: Broadcast, order: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, Grams]]:
    """Forward payloads in bounded chunks, since intermediate shards are chosen pseudo-randomly and can be skewed."""
    chunks, n_grams = [], 0
    for payload in (
        payload
        for batch in batches
        for payload in batch.to_pylist()
        if payload["n_grams"]
    ):
        chunks.append(codec.value.unpack(payload, order, width))
        n_grams += payload["n_grams"]
        if n_grams >= _RELAYED_AT_ONCE:
            yield payload["shard"], _concat_ngrams(chunks).merged()
            chunks, n_grams = [], 0
    if chunks:
        yield payload["shard"], _concat_ngrams(chunks).merged()


def _concat_ngrams(chunks: Sequence[Grams]) -> Grams:
    words, counts = zip(*chunks)
    return Grams(np.hstack(words), np.hstack(counts, dtype=np.int64))


def _store(
    receive: Producer, table: HashTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, Grams]]:
    for shard, received in receive(batches):
        ngrams = (
            received.completed() if len(received.counts) > table.width else received
        )
        table.write_shard(
            shard, Shard.of(combine_hashes(ngrams.words), ngrams.counts.T)
        )
        if len(ngrams.words) > 1:
            yield shard, ngrams.shortened()
