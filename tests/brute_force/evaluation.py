"""Reports on logged grid searches and holdout scores."""

from itertools import product

import numpy as np

from tests.brute_force import formulas as f
from tests.brute_force.formulas import column, group_rows, is_finite

PENALTIES = ["l1", "l2", "elasticnet"]
GRID = [
    {"penalty": penalty, "alpha": alpha, "l1_ratio": ratio}
    for alpha, ratio, penalty in product(
        [0.0011, 0.0012, 0.0013], [0.0, 0.2, 0.4, 0.6, 0.8, 1.0], PENALTIES
    )
]
CANDIDATE_KEY = ("search_id", "penalty", "alpha", "l1_ratio")


def _distinct_fits(t):
    return f.distinct(t.rows("search_results"), *CANDIDATE_KEY, "fold")


def _aggregate_fold_scores(fits):
    for folds in group_rows(fits, *CANDIDATE_KEY).values():
        yield folds[0] | {
            "n_folds": len(folds),
            "n_scored": sum(is_finite(fit["accuracy"]) for fit in folds),
            "mean_accuracy": f.mean_of(fit["accuracy"] for fit in folds),
            "mean_auc": f.mean_of(fit["auc"] for fit in folds),
        }


def labeled_scores(t):
    return [row for row in t.scored if row["label"] in (-1, 1)]


def cell(rows, actual, predicted, threshold=0.5):
    return sum(
        row["label"] == actual and (1 if row["score"] > threshold else -1) == predicted
        for row in rows
    )


def cv_scores(t):
    return _aggregate_fold_scores(_distinct_fits(t))


def cv_results_pivot(t):
    alphas = {"alpha_0011": 0.0011, "alpha_0012": 0.0012, "alpha_0013": 0.0013}
    for rows in group_rows(cv_scores(t), "search_id", "l1_ratio").values():
        by_alpha = group_rows(rows, "alpha")
        yield rows[0] | {
            name: f.mean_of(column(by_alpha[a], "mean_accuracy"))
            for name, a in alphas.items()
        }


def best_candidate(t):
    def grid_sort_key(row):
        return (
            row["alpha"],
            row["l1_ratio"],
            (PENALTIES + [row["penalty"]]).index(row["penalty"]),
            row["penalty"],
        )

    scores = _aggregate_fold_scores(
        [fit for fit in _distinct_fits(t) if 0 <= fit["fold"] <= 7]
    )
    for eligible in group_rows(
        [row for row in scores if row["n_scored"] == 8], "search_id"
    ).values():
        best_accuracy = max(row["mean_accuracy"] for row in eligible)
        tied = [
            row for row in eligible if best_accuracy - row["mean_accuracy"] <= 1e-12
        ]
        yield min(tied, key=grid_sort_key) | {
            "n_eligible": len(eligible),
            "n_tied": len(tied),
        }


def pending_search_fits(t):
    for search_id, fits in group_rows(_distinct_fits(t), "search_id").items():
        logged_fits = group_rows(fits, *CANDIDATE_KEY[1:], "fold")
        for (candidate_no, candidate), fold in product(enumerate(GRID), range(8)):
            matches = logged_fits.get((*candidate.values(), fold), [])
            if not any(is_finite(fit["accuracy"]) for fit in matches):
                reason = "failed" if matches else "absent"
                yield candidate | {
                    "search_id": search_id,
                    "candidate_no": candidate_no,
                    "fold": fold,
                    "reason": reason,
                }


def confusion_matrix(t):
    for rows, threshold, actual, predicted in product(
        group_rows(labeled_scores(t), "run_id").values(), (0, 0.5), (-1, 1), (-1, 1)
    ):
        n = cell(rows, actual, predicted, threshold)
        yield rows[0] | {
            "threshold": threshold,
            "actual": actual,
            "predicted": predicted,
            "n": n,
        }


def classification_metrics(t):
    for rows in group_rows(labeled_scores(t), "run_id", "asset").values():
        true_positives = cell(rows, 1, 1)
        yield rows[0] | {
            "n": len(rows),
            "accuracy": (true_positives + cell(rows, -1, -1)) / len(rows),
            "precision_up": true_positives
            and true_positives / (true_positives + cell(rows, -1, 1)),
            "recall_up": true_positives
            and true_positives / (true_positives + cell(rows, 1, -1)),
        }


def roc_auc(t):
    for run_id, rows in group_rows(labeled_scores(t), "run_id").items():
        labels = column(rows, "label")
        counts = {"n_up": int(sum(labels == 1)), "n_down": int(sum(labels == -1))}
        yield {"run_id": run_id, "auc": f.auc(labels, column(rows, "score"))} | counts


def roc_curve(t):
    for run_id, rows in group_rows(labeled_scores(t), "run_id").items():
        labels = column(rows, "label")
        scores = column(rows, "score")
        thresholds = sorted(set(scores), reverse=True)
        class_scores = scores[labels == 1], scores[labels == -1]
        counts = np.array(
            [
                [np.sum(values >= threshold) for values in class_scores]
                for threshold in thresholds
            ]
        )
        points = [(None, 0, 0)] + [
            (threshold, *counts[i])
            for i, threshold in enumerate(thresholds)
            if i in (0, len(thresholds) - 1)
            or any(counts[i] - counts[i - 1] != counts[i + 1] - counts[i])
        ]
        for point_no, (threshold, tp, fp) in enumerate(points):
            rates = {
                "tpr": f.safe_divide(tp, len(class_scores[0])),
                "fpr": f.safe_divide(fp, len(class_scores[1])),
            }
            yield {
                "run_id": run_id,
                "point_no": point_no,
                "threshold": threshold,
                "tp": tp,
                "fp": fp,
            } | rates
