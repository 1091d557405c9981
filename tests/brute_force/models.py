"""Scoring with stored models, and logistic regression using a slow first-order solver."""

import datetime
from itertools import pairwise

import numpy as np

from tests.brute_force import datasets
from tests.brute_force import formulas as f
from tests.brute_force.formulas import column, group_rows, is_finite
from tests.brute_force.tables import FEATURES


class ExactLogistic:
    """Logistic regression that minimizes the elastic-net objective by accelerated proximal gradient descent."""

    def __init__(self, days, penalty, alpha, l1_ratio):
        l1_share = {"l1": 1, "l2": 0, "elasticnet": l1_ratio}[penalty]
        self.means, self.scales = datasets.scaling(days)
        self._l1, self._l2 = (
            alpha * share * np.array([0, 1, 1, 1, 1, 1])
            for share in (l1_share, 1 - l1_share)
        )
        self._signed = self._design(days) * column(days, "label")[:, None]
        step_size = 1 / (np.linalg.norm(self._signed, 2) ** 2 / len(days) / 4 + alpha)
        weights = lookahead = np.zeros(6)
        momentum_steps = 0
        for _ in range(50_000):
            gradient = (
                -f.sigmoid(-self._signed @ lookahead) @ self._signed / len(days)
                + self._l2 * lookahead
            )
            prox_input = lookahead - step_size * gradient
            new_weights = np.sign(prox_input) * np.maximum(
                np.abs(prox_input) - step_size * self._l1, 0
            )
            if np.abs(new_weights - lookahead).max() < 1e-9:
                break
            momentum_steps = (
                0
                if (lookahead - new_weights) @ (new_weights - weights) > 0
                else momentum_steps + 1
            )
            weights, lookahead = new_weights, new_weights + momentum_steps / (
                momentum_steps + 3
            ) * (new_weights - weights)
        self.weights = new_weights

    def objective(self, weights=None):
        weights = self.weights if weights is None else np.array(weights)
        loss = np.logaddexp(0, -self._signed @ weights).mean()
        return loss + self._l1 @ np.abs(weights) + self._l2 @ weights**2 / 2

    def probabilities(self, days):
        return f.sigmoid(self._design(days) @ self.weights)

    def accuracy(self, days):
        return np.mean((self.probabilities(days) > 0.5) == (column(days, "label") == 1))

    def auc(self, days):
        return f.auc(column(days, "label"), self.probabilities(days))

    def _design(self, days):
        return np.column_stack(
            [
                np.ones(len(days)),
                (datasets.feature_matrix(days) - self.means) / self.scales,
            ]
        )


def has_both_labels(days):
    return len({day["label"] for day in days}) == 2


def pooled_folds(t):
    """Return the (training, validation) feature rows for each fold over the pooled training dates."""
    by_date = group_rows(
        [day for day in datasets.feature_table(t) if day["pooled_split"] == "train"],
        "trade_date",
    )
    return [
        tuple([day for date in dates for day in by_date[date]] for dates in splits)
        for splits in datasets.time_series_folds(sorted(by_date))
    ]


def _is_finite_array(values, expected_length):
    return (
        values is not None
        and len(values) == expected_length
        and all(map(is_finite, values))
    )


def _prediction_rows(model, days, margins):
    for day, margin in zip(days, margins):
        prediction = {
            "probability": f.sigmoid(margin),
            "prediction": 1 if margin > 0 else -1,
        }
        yield day | {"model_id": model["model_id"]} | prediction


def selected_features(t):
    for model in t.rows("logistic_models"):
        coefs = model["coefs"]
        names = (
            [name for name, coef in zip(FEATURES, coefs) if coef != 0]
            if _is_finite_array(coefs, 5)
            else None
        )
        counts = {
            "n_features": None if coefs is None else len(coefs),
            "selected": names,
        }
        yield model | counts | {"n_selected": None if names is None else len(names)}


def predict_logistic(t):
    for model in t.rows("logistic_models"):
        is_valid = all(
            _is_finite_array(model[name], 5) for name in ("means", "scales", "coefs")
        )
        if is_valid and min(model["scales"]) > 0 and is_finite(model["intercept"]):
            days = t.features.get(model["asset"], [])
            z = (datasets.feature_matrix(days) - model["means"]) / model["scales"]
            yield from _prediction_rows(
                model, days, model["intercept"] + z @ model["coefs"]
            )


def predict_sequence_classifier(t):
    for model in t.rows("lstm_classifiers"):
        units = model["units"]
        sizes = {
            "kernel": 20 * units,
            "recurrent": 4 * units * units,
            "bias": 4 * units,
            "out_weights": units,
        }
        is_valid = (
            units > 0
            and is_finite(model["out_bias"])
            and all(_is_finite_array(model[name], n) for name, n in sizes.items())
        )
        if is_valid and (days := t.features.get(model["asset"])):
            states = f.lstm_hidden_states(model, datasets.feature_matrix(days))
            yield from _prediction_rows(
                model, days, states @ model["out_weights"] + model["out_bias"]
            )


def resume_sequence_scoring(
    t, cutoff_dates=(datetime.date(2023, 7, 1), datetime.date(2024, 1, 1))
):
    models = {model["model_id"]: model for model in t.rows("lstm_classifiers")}
    for model_id, days in group_rows(
        predict_sequence_classifier(t), "model_id"
    ).items():
        for day, (hidden, cell) in zip(
            days,
            f.lstm_hidden_and_cell_states(
                models[model_id], datasets.feature_matrix(days)
            ),
        ):
            run_no = 1 + sum(day["trade_date"] >= cutoff for cutoff in cutoff_dates)
            yield day | {
                "run_no": run_no,
                "n_seen": day["row_no"] + 1,
                "hidden": hidden,
                "cell": cell,
            }


def predict_sequence_forecaster(t):
    windows = [row for row in datasets.sequence_windows(t) if row["split"] == "test"]
    f.assign_columns(
        windows,
        forecast=f.stacked_forecasts(
            t.rows("forecaster_layers"), [row["seq"] for row in windows]
        ),
    )
    return windows


def stored_model_leaderboard(t):
    leaderboard = []
    for family, predict in (
        ("logistic", predict_logistic),
        ("lstm", predict_sequence_classifier),
    ):
        for rows in group_rows(
            [row for row in predict(t) if row["asset_split"] == "test"], "model_id"
        ).values():
            n_correct = sum(row["prediction"] == row["label"] for row in rows)
            counts = {
                "n_test": len(rows),
                "n_right": n_correct,
                "accuracy": n_correct / len(rows),
            }
            leaderboard.append(rows[0] | {"family": family} | counts)
    for asset_models in group_rows(leaderboard, "asset").values():
        for model in asset_models:
            yield model | {
                "place": 1
                + sum(other["n_right"] > model["n_right"] for other in asset_models)
            }


def stored_model_returns(t):
    prev_dates = {
        (b["asset"], b["trade_date"]): a["trade_date"]
        for days in t.series.values()
        for a, b in pairwise(days)
    }
    for family, predict in (
        ("logistic", predict_logistic),
        ("lstm", predict_sequence_classifier),
    ):
        preds = {
            (row["model_id"], row["trade_date"]): row
            for row in predict(t)
            if row["asset_split"] == "test"
        }
        for (model_id, date), row in preds.items():
            prev, returns = preds.get(
                (model_id, prev_dates[row["asset"], date])
            ), dict.fromkeys(("model", "rule"), f.NAN)
            if prev and is_finite(prev["position"]) and prev["sigma"] > 0:
                scaled_ret = row["ret"] * 0.15 / (prev["sigma"] * 252**0.5)
                returns = {
                    "model": scaled_ret * (2 * prev["probability"] - 1),
                    "rule": scaled_ret * prev["position"],
                }
            yield from (
                row | {"family": family, "strategy": name, "strat_ret": r}
                for name, r in returns.items()
            )


def stored_signal_study(t):
    for days in group_rows(
        stored_model_returns(t), "family", "model_id", "strategy", order="trade_date"
    ).values():
        yield days[0] | f.metrics(column(days, "strat_ret"))
