"""Tests for the Kneser-Ney model against a reference implementation, plus hash array and payload round trips."""

import math
import re
import string
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import collect_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from trendspark.llm import hash_arrays, ngram_counts
from trendspark.llm.hash_arrays import HashTable, Shard
from trendspark.llm.language_model import (
    CountingSettings,
    load_language_model,
    score_texts,
    train_language_model,
)
from trendspark.llm.ngram_counts import Grams, NgramCodec

START, END = " start", " end"


def tokenize(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowercased), END]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.seen = Counter(token for text in texts for token in tokenize(text))
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            t = Counter(counts.values())
            can_estimate = all(t[k] for k in (1, 2, 3, 4))
            d = [
                k - (k + 1) * t[1] / (t[1] + 2 * t[2]) * t[k + 1] / t[k]
                for k in (1, 2, 3)
                if can_estimate
            ]
            self.discounts[n - 1] = [
                0,
                *(d if can_estimate and min(d) > 0 else (0.5, 1, 1.5)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {
            context: (
                sum(freqs.values()),
                sum(self.discounts[len(context)][min(c, 3)] for c in freqs.values()),
            )
            for context, freqs in self.followers.items()
        }

    def grams(self, text):
        padded = [START] * (self.order - 1) + tokenize(text)
        return zip(*(padded[shift:] for shift in range(self.order)))

    def chance(self, context, token):
        backoff_prob = (
            self.chance(context[1:], token) if context else 1 / (len(self.seen) + 1)
        )
        if context not in self.masses:
            return backoff_prob
        count, (total, discount_mass) = (
            self.followers[context].get(token, 0),
            self.masses[context],
        )
        return (
            count
            - self.discounts[len(context)][min(count, 3)]
            + discount_mass * backoff_prob
        ) / total

    def row(self, text):
        tokens = tokenize(text)
        smoothed_total = self.seen.total() + 0.5 * (len(self.seen) + 1)
        score = sum(
            math.log10(self.chance(ngram[:-1], ngram[-1])) for ngram in self.grams(text)
        )
        base_score = sum(
            math.log10((self.seen[token] + 0.5) / smoothed_total) for token in tokens
        )
        return (
            len(tokens),
            sum(token in self.seen for token in tokens),
            base_score,
            score,
            10 ** (-score / len(tokens)),
        )


def assert_scores(scored, rows, reference):
    actual = sorted(map(tuple, scored.collect()), key=str)
    expected = sorted(rows, key=lambda row: f"({row[0]},")
    assert [row[0] for row in actual] == [row[0] for row in expected]
    np.testing.assert_allclose(
        [row[1:] for row in actual],
        [reference.row(row[1]) for row in expected],
        rtol=1e-11,
    )


# Skewed data: one word accounts for a third of the tokens. Words resembling boundary markers are ordinary tokens.
TRAINING_ROWS = [(n, generate_text(n, 5 + n % 60)) for n in range(150)] + [
    (150, "THE " * 18_000),
    (151, "<s> start end </s>"),
]
HELD_OUT_ROWS = [
    (200 + n, generate_text(f"unseen {n}", 40) + " Zzz") for n in range(20)
]


@pytest.mark.parametrize(
    "settings",
    [
        CountingSettings(),
        CountingSettings(order=1),
        CountingSettings(order=2, shard_text_bytes=25_000, fan_out=3),
        CountingSettings(order=5, codebook_text_bytes=0),
    ],
    ids=["trigrams", "single words", "several hops", "no short codes"],
)
def test_memory_mapped_and_sharded_scoring_match_reference(
    spark, tmp_path, spark_settings, settings
):
    train_rows = TRAINING_ROWS + edge_case_rows()
    all_rows = TRAINING_ROWS + HELD_OUT_ROWS + edge_case_rows()
    train_language_model(
        with_conflicting_columns(documents(spark, train_rows)),
        f"{tmp_path}/a model",
        settings,
    )
    model = load_language_model(spark, f"{tmp_path}/a model")
    docs = with_conflicting_columns(documents(spark, all_rows))
    reference = ReferenceModel([row[1] for row in train_rows], settings.order)
    assert (model.n_tokens, model.n_types) == (
        reference.seen.total(),
        len(reference.seen),
    )
    assert_scores(score_texts(docs, model), all_rows, reference)
    with spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_scores(
            score_texts(docs, model, most_mapped_bytes=0), all_rows, reference
        )


def test_sharded_scoring_limits_text_blocks_per_row_group(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hash_arrays, "_BLOCK_BYTES", 1000)
    docs = documents(spark, TRAINING_ROWS).coalesce(1)
    scored = score_texts(
        docs, train_language_model(docs, str(tmp_path)), most_mapped_bytes=0
    )
    file_metadata = [pq.read_metadata(path) for path in scored.inputFiles()]
    n_blocks = [
        metadata.row_group(i).num_rows
        for metadata in file_metadata
        for i in range(metadata.num_row_groups)
    ]
    assert sum(n_blocks) > 10 and max(n_blocks) <= 2
    assert_scores(
        scored, TRAINING_ROWS, ReferenceModel([text for _, text in TRAINING_ROWS], 3)
    )


def test_varint_counts_round_trip_and_small_values_use_one_byte():
    counts = np.array([0, 1, 127, 128, 5, 16_383, 16_384, 0, 1 << 40, (1 << 63) - 1])
    packed = hash_arrays._pack_counts(counts, np.array([0, 3, 3, 7, 10]))
    assert [len(encoded) for encoded in packed.to_pylist()] == [3, 0, 8, 16]
    for packed_slice, expected in (
        (packed, counts),
        (packed[:2], counts[:3]),
        (packed[2:3], counts[3:7]),
    ):
        np.testing.assert_array_equal(
            hash_arrays._unpack_counts(packed_slice), expected
        )


def test_relay_forwards_all_ngrams_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(ngram_counts, "_RELAYED_AT_ONCE", 250)
    word_hashes = np.random.default_rng(2).integers(
        1 << 64, size=(10, 3, 100), dtype=np.uint64
    )
    codec = NgramCodec(word_hashes[0, 0])
    payloads = [
        codec.pack(Grams(hashes, np.ones((1, 100), np.int64)), np.full(100, 4))
        for hashes in word_hashes
    ]
    batches = ngram_counts._relay_payloads(
        SimpleNamespace(value=codec), 3, 1, iter(payloads)
    )
    assert [(shard, ngrams.counts.sum()) for shard, ngrams in batches] == [
        (4, 300),
        (4, 300),
        (4, 300),
        (4, 100),
    ]


def test_reference_probabilities_sum_to_one_per_context():
    reference = ReferenceModel([text for _, text in TRAINING_ROWS], 3)
    for context in [
        (START, START),
        (START, "ka"),
        ("the", "the"),
        ("never", "ka"),
        ("ka", "never"),
    ]:
        assert sum(
            reference.chance(context, token) for token in [*reference.seen, "unknown"]
        ) == pytest.approx(1)


def test_held_out_sentences_score_higher_than_reversed_sentences(spark, tmp_path):
    rng = np.random.default_rng(0)
    sentences = [
        [f"w{word % 200}" for word in np.cumsum(rng.integers(1, 4, 30))]
        for _ in range(400)
    ]
    model = train_language_model(
        documents(spark, enumerate(map(" ".join, sentences[:350]))), str(tmp_path)
    )
    texts = [
        " ".join(reorder(words))
        for words in sentences[350:]
        for reorder in (list, reversed)
    ]
    rows = collect_rows(
        score_texts(documents(spark, enumerate(texts)), model).orderBy("doc_id")
    )
    assert all(row["score"] > row["base_score"] for row in rows[::2])
    assert (
        max(row["perplexity"] for row in rows[::2])
        < min(row["perplexity"] for row in rows[1::2]) / 10
    )


def test_handles_empty_input_and_validates_model_path(spark, tmp_path):
    empty_df = documents(spark, [])
    rows = [(1, "some words"), (2, None)]
    with pytest.raises(FileNotFoundError):
        load_language_model(spark, str(tmp_path))
    model = train_language_model(empty_df, str(tmp_path))
    assert_scores(
        score_texts(documents(spark, rows), model), rows, ReferenceModel([], 3)
    )
    assert (
        score_texts(empty_df, model).collect()
        == score_texts(empty_df, model, 0).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        train_language_model(empty_df, str(tmp_path))


@pytest.mark.parametrize("n_entries", [0, 1, 300, 200_000])
def test_memory_mapped_shard_returns_counts_only_for_stored_hashes(tmp_path, n_entries):
    rng = np.random.default_rng(n_entries)
    hashes, missing_hashes = (
        np.unique(rng.integers(1 << 64, size=n, dtype=np.uint64))
        for n in (n_entries, 1000)
    )
    counts = rng.integers(1, 1 << 40, (n_entries, 2))
    table = HashTable(f"file:{tmp_path}", 1, 2)
    table.write_shard(0, Shard.of(hashes, counts))
    shard = table.open_shard(0)
    assert not shard.tails.flags.owndata and not shard.tails.flags.writeable
    np.testing.assert_array_equal(shard.look_up(hashes[::-1]), counts[::-1])
    assert not shard.look_up(
        np.append(missing_hashes, np.array([0, (1 << 64) - 1], np.uint64))
    ).any()


@pytest.mark.parametrize("largest_count", [3, 1 << 40])
def test_ngram_payloads_round_trip(largest_count):
    rng = np.random.default_rng(1)
    word_hashes = rng.integers(1 << 64, size=500, dtype=np.uint64)
    ngrams = Grams(
        rng.choice(word_hashes, (3, 2000)), rng.integers(largest_count, size=(2, 2000))
    )
    codec = NgramCodec(word_hashes[:400])
    shards = rng.integers(5, size=2000)
    for payload in codec.pack(ngrams, shards).to_pylist():
        expected = (field[:, shards == payload["shard"]].tolist() for field in ngrams)
        actual = (field.tolist() for field in codec.unpack(payload, 3, 2))
        assert sorted(zip(*sum(expected, []))) == sorted(zip(*sum(actual, [])))
