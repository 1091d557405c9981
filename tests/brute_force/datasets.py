"""Features, labels, splits and samples."""

import numpy as np

from tests.brute_force import formulas as f
from tests.brute_force.formulas import column, group_rows, is_finite
from tests.brute_force.tables import FEATURES


def training_rows(days):
    return [day for day in days if day["asset_split"] == "train"]


def time_series_folds(items, n_folds=8):
    """Split a list into expanding-window (training, validation) folds. Return no folds if it is too short."""
    size = len(items) // (n_folds + 1)
    starts = [len(items) - (n_folds - fold) * size for fold in range(n_folds) if size]
    return [(items[:start], items[start : start + size]) for start in starts]


def feature_matrix(days):
    return np.array([[day[name] for name in FEATURES] for day in days]).reshape(
        -1, len(FEATURES)
    )


def scaling(days):
    values = feature_matrix(days)
    return values.mean(axis=0), np.where(
        np.ptp(values, axis=0) == 0, 1, values.std(axis=0)
    )


def normalized_returns(t):
    for days in t.series.values():
        observation_rows = [day | {"clock": "observation"} for day in days]
        f.assign_columns(observation_rows, **f.normalized_returns(column(days, "ret")))
        yield from observation_rows + [day | {"clock": "calendar"} for day in days]


def trend_label(t):
    for days in t.series.values():
        known_labels = [
            (1 if day["trend"] > 0 else -1) if is_finite(day["trend"]) else None
            for day in days
        ]
        for day, label, next_label in zip(
            days, known_labels, known_labels[1:] + [None]
        ):
            yield day | {
                "label": label or -1,
                "known_label": label,
                "next_label": next_label,
            }


def feature_table(t):
    return [day for days in t.features.values() for day in days]


def chronological_split(t):
    return feature_table(t)


def walk_forward_folds(t):
    for asset, days in t.features.items():
        for fold, splits in enumerate(time_series_folds(training_rows(days))):
            for role, rows in zip(("train", "validate"), splits):
                date_range = {
                    "first_date": rows[0]["trade_date"],
                    "last_date": rows[-1]["trade_date"],
                }
                counts = {
                    "n_rows": len(rows),
                    "n_up": sum(row["label"] == 1 for row in rows),
                }
                yield {"asset": asset, "fold": fold, "role": role} | counts | date_range


def standardize(t):
    z_cols = [name.replace("nr", "z") for name in FEATURES]
    for days in t.features.values():
        if training_rows(days):
            means, scales = scaling(training_rows(days))
            yield from (
                day | dict(zip(z_cols, z))
                for day, z in zip(days, (feature_matrix(days) - means) / scales)
            )


def sequence_windows(t):
    valid_signals = [row for row in t.signals if is_finite(row["signal_value"])]
    for rows in group_rows(
        valid_signals, "asset", "split", order="trade_date"
    ).values():
        values = [row["signal_value"] for row in rows]
        yield from (
            rows[i] | {"seq": values[i - 63 : i], "target": values[i]}
            for i in range(63, len(rows))
        )


def export_forecaster_signals(t, train_tenths=9):
    for day in t.days.values():
        if is_finite(day["position"]):
            split = (
                "train"
                if day["tick"] < train_tenths * len(t.calendar) // 10
                else "test"
            )
            yield day | {"split": split, "signal_value": day["position"]}
