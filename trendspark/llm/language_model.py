"""Perplexity scoring with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Spark aggregates the training n-gram counts into sorted hash arrays, one table per order. Workers memory-map the
arrays and interpolate from the raw counts, so training needs no joins between orders.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.llm.arrays import lengths_to_offsets, mix64
from trendspark.llm.hash_arrays import HashTable, read_by_shard, read_in_place
from trendspark.llm.ngram_counts import (
    COUNT,
    FOLLOWERS,
    N_COUNTS,
    OCCURRENCES,
    TOTAL,
    find_frequent_words,
    count_ngrams,
    build_token_stream,
)
from trendspark.operators.partitioning import estimate_task_count
from trendspark.sources import filesystem

MAX_MAPPED_BYTES = 4 << 30
SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_METADATA_NAME = "_model"


@dataclass(frozen=True)
class CountingSettings:
    """``order`` is the maximum n-gram length. The other settings affect partitioning and compression, not counts.

    There is one shard per ``shard_text_bytes`` of training text, and each task sends to at most ``fan_out`` shards.
    About ``codebook_text_bytes`` of text is sampled to find the frequent words that get short codes in the shuffle.
    """

    order: int = 3
    shard_text_bytes: int = 6 << 20
    fan_out: int = 512
    codebook_text_bytes: int = 48 << 20

    def __post_init__(self):
        if self.order < 1 or self.fan_out < 2:
            raise ValueError("the order must be 1 or more, and the fan-out 2 or more")


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for a stored model. ``tallies`` holds the counts of counts (1, 2, 3, 4 and 5+) for each order."""

    folder: str
    order: int
    n_shards: int
    n_tokens: int = 0
    n_bytes: int = 0
    tallies: list[list[int]] | None = None

    @property
    def n_types(self) -> int:
        """The number of distinct training tokens."""
        return sum(self.tallies[0])

    @property
    def tables(self) -> list[HashTable]:
        """The count table for each order, starting with unigrams."""
        widths = [N_COUNTS] * (self.order - 1) + [1]
        return [
            HashTable(f"{self.folder}/order-{n}", self.n_shards, width)
            for n, width in enumerate(widths, start=1)
        ]

    def discounts(self, order: int) -> np.ndarray:
        """Return the discounts for n-grams with counts of 0, 1, 2 and 3+."""
        count_freqs = np.array(self.tallies[order - 1][:4], float)
        counts = np.arange(1, 4)
        if count_freqs.all():
            estimates = (
                counts
                - (counts + 1)
                * count_freqs[0]
                / (count_freqs[0] + 2 * count_freqs[1])
                * count_freqs[1:]
                / count_freqs[:-1]
            )
            if (estimates > 0).all():
                return np.append(0.0, estimates)
        return np.append(0.0, _FALLBACK_DISCOUNTS)


def train_language_model(
    docs: DataFrame, path: str, settings: CountingSettings = CountingSettings()
) -> LanguageModel:
    """Count all n-grams in ``text`` and write a new model to ``path``, a directory shared by all executors.

    Each text is split on ASCII whitespace, with A to Z lowercased and an end token appended. A null, empty or blank
    text yields only the end token. Duplicate rows are counted each time, and other columns are ignored. Empty
    input produces a model with an empty vocabulary.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    if filesystem.exists(spark, filesystem.join_path(path, _METADATA_NAME)):
        raise FileExistsError(f"{path} already holds a language model")
    n_bytes = (
        texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0]
        or 1
    )
    n_shards = estimate_task_count(spark, n_bytes, settings.shard_text_bytes)
    model = LanguageModel(
        filesystem.qualify_path(spark, path), settings.order, n_shards
    )
    frequent_words = find_frequent_words(
        texts.sample(min(1.0, settings.codebook_text_bytes / n_bytes), seed=0)
    )
    count_ngrams(texts, model.tables, frequent_words, settings.fan_out)

    model = _with_totals(spark, model)
    filesystem.write_text(
        spark, filesystem.join_path(path, _METADATA_NAME), json.dumps(asdict(model))
    )
    return model


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load the model that :func:`train_language_model` wrote to ``path``. Raise if training did not complete."""
    metadata_json = filesystem.read_text(
        spark, filesystem.join_path(path, _METADATA_NAME)
    )
    if metadata_json is None:
        raise FileNotFoundError(f"{path} holds no complete language model")
    return LanguageModel(
        **json.loads(metadata_json) | {"folder": filesystem.qualify_path(spark, path)}
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, most_mapped_bytes: int = MAX_MAPPED_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), two scores and ``perplexity`` per row.

    ``score`` is the log10 probability of the text, with all out-of-vocabulary words treated as one unknown token.
    ``base_score`` is its log10 probability under a unigram baseline with add-0.5 smoothing.

    A null, empty or blank text is scored as just the end token, and identical texts get identical scores. Duplicate
    rows and null ids are preserved, other columns are ignored, and empty input returns no rows. A model with an
    empty vocabulary scores every text as 0.

    A model of up to ``most_mapped_bytes`` on a mounted file system is memory-mapped by every task, avoiding a shuffle.
    Otherwise, lookups are shuffled to the model's shards, with the same results.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    can_mmap = model.folder.startswith("file:") and model.n_bytes <= most_mapped_bytes
    scores = (read_in_place if can_mmap else read_by_shard)(
        texts, model.tables, partial(_ScoringBlock, model), SCORE_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    )


class _ScoringBlock:
    """A block of texts to score. For each order, ``hashes`` holds the hash of the n-gram ending at each position."""

    def __init__(self, model: LanguageModel, texts: pa.Array):
        token_stream, self._places, self._n_tokens = build_token_stream(
            texts, model.order
        )
        self._model = model
        self.hashes = [mix64(token_stream)]
        while len(self.hashes) < model.order:
            self.hashes.append(mix64(np.roll(self.hashes[-1], 1) + token_stream))

    def finish(
        self, rows: pa.RecordBatch, counts: Iterator[np.ndarray]
    ) -> pa.RecordBatch:
        model, positions = self._model, self._places
        probs = np.full(len(positions), 1 / (model.n_types + 1))
        # Unigrams have an empty context, whose total count is the number of distinct bigrams.
        n_singletons, n_doubletons, *n_frequent = model.tallies[0]
        context_totals = sum(model.tallies[1]) if model.order > 1 else model.n_tokens
        backoff_mass = model.discounts(1)[1:] @ (
            n_singletons,
            n_doubletons,
            sum(n_frequent),
        )
        for order, stats in enumerate(counts, start=1):
            ngram_counts = stats[:, COUNT][positions]
            discounted_counts = ngram_counts - model.discounts(order).take(
                ngram_counts, mode="clip"
            )
            np.divide(
                discounted_counts + backoff_mass * probs,
                context_totals,
                out=probs,
                where=context_totals > 0,
            )
            if order == 1:
                occurrences = stats[:, OCCURRENCES][positions]
            if order < model.order:
                context_totals = stats[:, TOTAL][positions - 1]
                backoff_mass = sum(
                    map(
                        np.multiply,
                        stats[:, FOLLOWERS].T,
                        model.discounts(order + 1)[1:],
                    )
                )[positions - 1]
        unigram_probs = (occurrences + 0.5) / (
            model.n_tokens + 0.5 * (model.n_types + 1)
        )
        sum_by_text = partial(
            np.add.reduceat, indices=lengths_to_offsets(self._n_tokens)[:-1]
        )
        return pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_tokens": self._n_tokens,
                "n_known": sum_by_text(np.minimum(occurrences, 1)),
                "base_score": sum_by_text(np.log10(unigram_probs)),
                "score": sum_by_text(np.log10(probs)),
            }
        )


def _with_totals(spark: SparkSession, model: LanguageModel) -> LanguageModel:
    """Add aggregated shard statistics to the model. Reading shards back also checks that workers can access them."""
    tables = model.tables
    columns = ["order", "n_tokens", "n_bytes", "one", "two", "three", "four", "more"]

    def compute_shard_stats(order: int, shard_id: int) -> list[int]:
        shard = tables[order - 1].open_shard(shard_id)
        entries_per_row = np.bincount(shard.row_numbers, minlength=len(shard.rows))
        count_freqs = (
            entries_per_row @ (np.minimum(shard.rows[:, COUNT], 5) == count)
            for count in range(1, 6)
        )
        return [
            order,
            entries_per_row @ shard.rows[:, OCCURRENCES],
            sum(array.nbytes for array in shard),
            *count_freqs,
        ]

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [
                compute_shard_stats(order + 1, shard_id)
                for shard_id in batch["id"].to_pylist()
                for order in range(len(tables))
            ]
            yield pa.record_batch(list(np.array(stats, np.int64).T), columns)

    stats_df = spark.range(model.n_shards).mapInArrow(
        summarize_shards, ", ".join(f"{name} bigint" for name in columns)
    )
    totals = sorted(stats_df.groupBy("order").sum(*columns[1:]).collect())
    n_bytes = sum(row[2] for row in totals)
    count_freqs = [list(row[3:]) for row in totals]
    return replace(model, n_tokens=totals[0][1], n_bytes=n_bytes, tallies=count_freqs)
