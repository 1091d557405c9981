"""Tests for the Bradley-Terry quality ranker on synthetic text and deliberately corrupted copies."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from trendspark.llm import quality
from trendspark.llm.text_statistics import compute_text_statistics

TEXT_CORRUPTIONS = [
    lambda text: " ".join(f"{word}!!" for word in text.upper().split()),
    lambda text: " | ".join(text.split()),
    lambda text: " ".join(word for word in text.split()[:4] for _ in range(20)),
]


def is_good(number):
    return number % 5 != 0


def corpus_rows():
    texts = {doc_id: generate_text(doc_id, 30 + doc_id % 90) for doc_id in range(400)}
    return [
        (doc_id, text if is_good(doc_id) else TEXT_CORRUPTIONS[doc_id % 3](text))
        for doc_id, text in texts.items()
    ]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


TRAINING_LABELS = [(doc_id, int(is_good(doc_id))) for doc_id in range(200)]


def test_minimize_pair_loss_recovers_true_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([1.5, -1.0, 0.0])
    differences = rng.standard_normal((20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-differences @ true_weights))
    fitted_weights = quality.minimize_pair_loss(
        differences * np.where(first_wins, 1, -1)[:, None], ridge=1e-6
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)


def test_classifies_unlabelled_documents_correctly(spark):
    docs = with_conflicting_columns(documents(spark, corpus_rows() + edge_case_rows()))
    labels_df = labels(
        spark,
        [*TRAINING_LABELS, *TRAINING_LABELS[:9], (300, None), (None, 0), (77_777, 0)],
    )
    scored = collect_rows(quality.score_quality(docs, labels_df, pass_score=0.7))
    assert len(scored) == docs.count()
    assert all(
        0 <= row["score"] <= 1 and row["kept"] == (row["score"] >= 0.7)
        for row in scored
    )
    by_id = {row["doc_id"]: row for row in scored}
    assert [by_id[doc_id]["kept"] for doc_id in range(200, 400)] == [
        is_good(doc_id) for doc_id in range(200, 400)
    ]
    assert by_id[-5]["score"] == by_id[900]["score"]

    filtered = quality.drop_low_quality(docs, labels_df)
    assert filtered.dtypes == docs.dtypes
    assert sorted(str(r["doc_id"]) for r in filtered.collect()) == sorted(
        str(r["doc_id"]) for r in scored if r["kept"]
    )


def test_quantile_cutoff_splits_preference_ranking_without_splitting_ties(spark):
    docs = documents(spark, corpus_rows())
    pairs = [(doc_id + 1, doc_id) for doc_id in range(0, 200, 5)] + [
        (None, 0),
        (77_777, 0),
    ]
    ranker = quality.fit_ranker(
        docs, spark.createDataFrame(pairs, "winner bigint, loser bigint")
    )
    merits = quality.compute_merits(docs, ranker)
    cutoff = quality.cutoff_at_quantile(merits, 0.2)
    assert cutoff.quantile == 0.2
    assert sorted(
        r["doc_id"] for r in merits.filter(F.col("merit") < cutoff.merit).collect()
    ) == list(range(0, 400, 5))
    assert quality.cutoff_at_quantile(
        merits.withColumn("merit", F.lit(1.0)), 0.9
    ) == quality.Cut(0.0, 0.0)


@pytest.mark.parametrize("given", [[], [(1, 1), (2, 1)], [(0, 0), (5, 0)]])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, given):
    assert (
        quality.drop_low_quality(
            documents(spark, corpus_rows()[:20]), labels(spark, given)
        ).count()
        == 20
    )


def test_merits_and_cutoffs_match_brute_force(spark):
    rows = corpus_rows()[:60]
    pairs = [(doc_id + 1, doc_id) for doc_id in range(0, 40, 5)]
    ridge = 0.5
    stats = np.vstack([compute_text_statistics(pa.array([text])) for _, text in rows])
    train_stats = stats[np.unique(pairs)]
    z_scores = (
        (stats - train_stats.mean(axis=0)) / np.maximum(train_stats.std(axis=0), 0.01)
    ).clip(-6, 6)
    features = np.hstack(
        [z_scores, *(np.maximum(z_scores - knot, 0) for knot in (-1, 0, 1, 2))]
    )
    differences = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    weights = np.zeros(features.shape[1])
    learning_rate = 1 / (ridge + np.square(differences).sum(axis=1).max())
    for _ in range(50_000):
        weights += learning_rate * (
            1 / (1 + np.exp(differences @ weights)) @ differences / len(pairs)
            - ridge * weights
        )

    docs = documents(spark, rows)
    preferences = spark.createDataFrame(pairs, "winner bigint, loser bigint")
    merits = quality.compute_merits(
        docs,
        quality.fit_ranker(docs, preferences, quality.RankingSettings(ridge=ridge)),
    )
    actual = np.array([merit for _, merit in sorted(merits.collect())])
    assert actual == pytest.approx(features @ weights, abs=1e-3)
    for quantile in (0, 0.31, 1):
        rejected = [np.mean(actual <= merit) <= quantile for merit in actual]
        assert (
            actual < quality.cutoff_at_quantile(merits, quantile).merit
        ).tolist() == rejected


def test_estimated_quantile_matches_negative_label_rate_despite_poor_ranking(spark):
    merits = spark.range(10_000).select(
        F.col("id").alias("doc_id"), (F.col("id") / 1024).alias("merit")
    )
    labels_df = merits.select(
        "doc_id", (F.col("doc_id") % 10 >= 3).cast("int").alias("label")
    )
    assert quality.estimate_quantile_from_labels(merits, labels_df) == pytest.approx(
        0.3, abs=0.015
    )
