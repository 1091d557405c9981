"""Quality filtering by Bradley-Terry ranking.

A document's *merit* (its latent score) is linear in its text features, and one document is preferred to another with
probability ``sigmoid(difference of merits)``. The weights minimize the logistic loss on preference
pairs. Merits are defined only up to an additive constant, so the cutoff between kept and rejected documents is set at
a quantile of the corpus merits.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.llm.arrays import (
    lengths_to_offsets,
    pack_rows,
    iter_text_chunks,
    unpack_rows,
)
from trendspark.llm.sieves import replicate_rows, row_hash
from trendspark.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from trendspark.sources.scratch import materialize

# Features are the standardized statistics plus hinge terms at these knots, so merit is piecewise linear in them.
_KNOTS = np.array([-1.0, 0.0, 1.0, 2.0])
_MAX_Z_SCORE = 6.0
_MIN_STDDEV = 0.01
# Merits are quantized, which bounds the size of their histogram and makes its quantiles exact.
_MERIT_STEP = 1 / 1024
_MAX_MERIT = 48.0
_STANDARD_ERRORS = 3.0


@dataclass(frozen=True)
class RankingSettings:
    """Training settings for the ranker. Training uses at most ``most_pairs`` pairs, sampled by hash."""

    most_pairs: int = 20_000
    ridge: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class Ranker:
    """A fitted Bradley-Terry model."""

    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray

    def merit(self, text: Column) -> Column:
        """Compute the merit of each full text, treating null as empty. The result depends only on the text."""

        @F.arrow_udf("double")
        def predict_merit(texts: pa.Array) -> pa.Array:
            chunks = iter_text_chunks([pa.record_batch({"text": texts})])
            features = _build_features(
                np.vstack([compute_text_statistics(chunk) for _, chunk in chunks]),
                self.means,
                self.scales,
            )
            merits = (features * self.weights).sum(axis=1).clip(-_MAX_MERIT, _MAX_MERIT)
            return pa.array(np.round(merits / _MERIT_STEP) * _MERIT_STEP)

        return predict_merit(text)


@dataclass(frozen=True)
class Cut:
    """The cutoff between rejected and kept documents: a merit threshold and the fraction of the corpus below it."""

    merit: float
    quantile: float


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    settings: RankingSettings = RankingSettings(),
) -> Ranker:
    """Fit a ranker to ``preferences`` with ``winner`` and ``loser`` ids, such as a judge's pairwise comparisons.

    Pairs that reference an unknown document are skipped. With no pairs, every text has merit 0.
    """
    pairs = preferences.select(
        F.col("winner").cast("long"), F.col("loser").cast("long")
    ).dropna()
    sample = (
        pairs.orderBy(F.xxhash64(F.lit(settings.seed), "winner", "loser"))
        .limit(settings.most_pairs)
        .toArrow()
    )
    return _fit_pairwise(
        docs, sample["winner"].to_numpy(), sample["loser"].to_numpy(), settings
    )


def fit_ranker_to_labels(
    docs: DataFrame, labels: DataFrame, settings: RankingSettings = RankingSettings()
) -> Ranker:
    """Fit a ranker to ``labels`` (``doc_id``, ``label``) by randomly pairing good (1) and bad (0) documents."""
    matched_df = _clean_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sort_key = F.xxhash64(F.lit(settings.seed), "doc_id")
    good_ids, bad_ids = (
        matched_df.filter(F.col("label") == label)
        .orderBy(sort_key)
        .limit(settings.most_pairs)
        .toArrow()["doc_id"]
        .to_numpy()
        for label in (1, 0)
    )
    n_pairs = min(settings.most_pairs, len(good_ids) * len(bad_ids))
    losers = np.random.default_rng(settings.seed).permutation(
        np.resize(bad_ids, n_pairs)
    )
    return _fit_pairwise(docs, np.resize(good_ids, n_pairs), losers, settings)


def compute_merits(docs: DataFrame, ranker: Ranker, *extra_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``merit`` and ``extra_cols`` for every row, materialized to avoid recomputation."""
    return materialize(
        docs.select("doc_id", ranker.merit(F.col("text")).alias("merit"), *extra_cols),
        "merits",
    )


def cutoff_at_quantile(merits: DataFrame, quantile: float) -> Cut:
    """Return the highest cutoff that rejects at most ``quantile`` of the documents. Ties are never split."""
    cutoffs, quantiles, _, _ = _candidate_cutoffs(
        merits.withColumn("label", F.lit(None).cast("int"))
    )
    index = np.searchsorted(quantiles, quantile, side="right") - 1
    return Cut(float(cutoffs[index]), float(quantiles[index]))


def estimate_quantile_from_labels(merits: DataFrame, labels: DataFrame) -> float:
    """Estimate the corpus quantile whose rejection rate on labelled documents matches the fraction labelled bad.

    For a representative sample, this equals the fraction of bad labels; if bad documents were oversampled, it is
    correspondingly lower. Candidates within three standard errors of that fraction are considered, and the middle one
    of those with the fewest misclassifications is chosen. Returns 0 unless both classes are present.
    """
    cutoffs, quantiles, good_below, bad_below = _candidate_cutoffs(
        merits.join(_clean_labels(labels), "doc_id", "left")
    )
    n_good, n_bad = good_below[-1], bad_below[-1]
    if not (n_good and n_bad):
        return 0.0
    bad_fraction = n_bad / (n_good + n_bad)
    margin = _STANDARD_ERRORS * math.sqrt(
        bad_fraction * (1 - bad_fraction) / (n_good + n_bad)
    )
    distances = np.abs((good_below + bad_below) / (n_good + n_bad) - bad_fraction)
    errors = np.where(
        distances <= max(margin, distances.min()), good_below - bad_below, np.inf
    )
    best = np.flatnonzero(errors == errors.min())
    return float(
        quantiles[best[np.abs(cutoffs[best] - cutoffs[best[[0, -1]]].mean()).argmin()]]
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    pass_score: float = 0.5,
    settings: RankingSettings = RankingSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``merit``, a ``score`` between 0 and 1, and a ``kept`` flag for every row.

    The lowest ``quantile`` of the corpus is rejected; the default comes from :func:`estimate_quantile_from_labels`.
    The score is the win probability against a reference merit, set so that the cutoff scores ``pass_score``.

    Null texts are scored as empty, identical texts get the same score, and duplicate rows and null ids are preserved.
    Null labels are ignored, and conflicting labels resolve to the minimum. Texts may have any length, other columns
    are ignored, and empty input returns no rows.
    """
    merits, cutoff = _compute_merits_and_cutoff(docs, labels, quantile, settings)
    score = 1 / (
        1
        + F.exp(cutoff.merit - F.col("merit") - math.log(pass_score / (1 - pass_score)))
    )
    return merits.withColumns({"score": score, "kept": score >= pass_score})


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    settings: RankingSettings = RankingSettings(),
) -> DataFrame:
    """Filter ``docs`` to the rows kept by :func:`score_quality`, preserving all columns. Each text is scored once."""
    row_key = row_hash()
    merits, cutoff = _compute_merits_and_cutoff(
        docs, labels, quantile, settings, row_key.alias("row_key")
    )
    return replicate_rows(
        docs,
        merits.withColumn("copies", (F.col("merit") > cutoff.merit).cast("int")),
        row_key,
    )


def _compute_merits_and_cutoff(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None,
    settings: RankingSettings,
    *extra_cols: Column,
) -> tuple[DataFrame, Cut]:
    merits = compute_merits(
        docs, fit_ranker_to_labels(docs, labels, settings), *extra_cols
    )
    return merits, cutoff_at_quantile(
        merits,
        estimate_quantile_from_labels(merits, labels) if quantile is None else quantile,
    )


def _clean_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(F.col("doc_id").cast("long"), "label").filter(
        F.col("label").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.min("label").alias("label"))


def _candidate_cutoffs(
    merits: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each cutoff between or outside the merits, with the row fraction and good/bad label counts below it."""
    counts = (
        F.count("*"),
        F.count_if(F.col("label") == 1),
        F.count_if(F.col("label") == 0),
    )
    histogram = merits.groupBy("merit").agg(*counts).toArrow().sort_by("merit")
    values, n_rows, n_good, n_bad = (column.to_numpy() for column in histogram.columns)
    padded = (
        np.concatenate([values[:1] - 2, values, values[-1:] + 2])
        if len(values)
        else np.zeros(2)
    )
    return (
        (padded[:-1] + padded[1:]) / 2,
        lengths_to_offsets(n_rows) / max(n_rows.sum(), 1),
        lengths_to_offsets(n_good),
        lengths_to_offsets(n_bad),
    )


def _fit_pairwise(
    docs: DataFrame, winners: np.ndarray, losers: np.ndarray, settings: RankingSettings
) -> Ranker:
    ids, statistics = _collect_statistics(docs, np.union1d(winners, losers))
    is_valid = np.isin(winners, ids) & np.isin(losers, ids)
    if not is_valid.any():
        return Ranker(
            np.zeros(len(STATISTIC_NAMES)),
            np.ones(len(STATISTIC_NAMES)),
            np.zeros(len(STATISTIC_NAMES) * (1 + len(_KNOTS))),
        )
    means = statistics.mean(axis=0)
    scales = np.maximum(statistics.std(axis=0), _MIN_STDDEV)
    features = _build_features(statistics, means, scales)
    differences = (
        features[np.searchsorted(ids, winners[is_valid])]
        - features[np.searchsorted(ids, losers[is_valid])]
    )
    return Ranker(means, scales, minimize_pair_loss(differences, settings.ridge))


def _collect_statistics(
    docs: DataFrame, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the ``doc_ids`` found in ``docs``, in ascending order, and the statistics of one text per id."""

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "statistics": pack_rows(compute_text_statistics(texts)),
                }
            )

    ids_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(doc_ids, pa.int64())})
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(
        F.broadcast(ids_df), "doc_id", "left_semi"
    )
    stats_df = texts.mapInArrow(compute_statistics, "doc_id bigint, statistics binary")
    stats_table = (
        stats_df.groupBy("doc_id")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not stats_table.num_rows:
        return np.empty(0, np.int64), np.empty((0, len(STATISTIC_NAMES)))
    return stats_table["doc_id"].to_numpy(), unpack_rows(
        stats_table["statistics"].combine_chunks(), np.float64
    )


def _build_features(
    statistics: np.ndarray, means: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    z_scores = ((statistics - means) / scales).clip(-_MAX_Z_SCORE, _MAX_Z_SCORE)
    return np.hstack([z_scores, *(np.maximum(z_scores - knot, 0) for knot in _KNOTS)])


def minimize_pair_loss(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Fit weights by damped Newton steps, minimizing regularized mean logistic loss on winner-minus-loser features."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).mean()
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(differences.shape[1])
    while True:
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = ridge * weights - error_probs @ differences / len(error_probs)
        hessian = (
            (differences.T * (error_probs * (1 - error_probs)))
            @ differences
            / len(error_probs)
        )
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-12:
            return weights
        while loss(weights - step) > loss(weights) - gradient @ step / 4:
            step /= 2
        weights = weights - step
