"""Single-series statistics, with each value computed directly from its input rows."""

import calendar
import datetime
import math
from collections import defaultdict

import numpy as np

NAN = math.nan
SPEEDS = ((8, 24), (16, 48), (32, 96))


def is_finite(value):
    return value is not None and math.isfinite(value)


def finite_or_nan(value):
    return value if is_finite(value) else NAN


def safe_divide(numerator, denominator):
    with np.errstate(all="ignore"):
        quotient = np.true_divide(numerator, denominator)
    return np.where(np.isfinite(quotient), quotient, NAN)[()]


def mean_of(values):
    finite_values = [value for value in values if is_finite(value)]
    return sum(finite_values) / len(finite_values) if finite_values else NAN


def group_rows(rows, *keys, order=None):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order]) if order else rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def distinct(rows, *keys):
    return [group[0] for group in group_rows(rows, *keys).values()]


def column(rows, name):
    return np.array([row[name] for row in rows], float)


def assign_columns(rows, **columns):
    for name, values in columns.items():
        for row, value in zip(rows, values, strict=True):
            row[name] = value


def previous(values):
    return np.concatenate([[NAN], values])[: len(values)]


def month_end(day):
    last_day = day.replace(day=calendar.monthrange(day.year, day.month)[1])
    last_business_day = last_day - datetime.timedelta(max(last_day.weekday() - 4, 0))
    return (
        last_business_day
        if day <= last_business_day
        else month_end(last_day + datetime.timedelta(1))
    )


def month_ends(start_date, end_date):
    ends = [month_end(start_date)]
    while ends[-1] < month_end(end_date):
        ends.append(month_end(ends[-1] + datetime.timedelta(5)))
    return ends


def sample_std(values):
    if len(values) < 2:
        return NAN
    return 0.0 if np.ptp(values) == 0 else np.std(values, ddof=1)


def prices(returns):
    index = np.cumprod(1 + returns)
    index[:1] = 1
    return index


def ewm_means(values, decay):
    weights = decay ** np.arange(len(values))[::-1]
    return np.array(
        [
            weights[-n:] @ values[:n] / weights[-n:].sum()
            for n in range(1, len(values) + 1)
        ]
    )


def ewm_stds(values, decay, ticks=None):
    ticks = np.arange(len(values)) if ticks is None else np.asarray(ticks, int)
    weights_by_lag = decay ** np.arange(np.ptp(ticks) + 1 if len(ticks) else 0)
    result = np.full(len(values), NAN)
    for i in range(1, len(values)):
        weights = weights_by_lag[ticks[i] - ticks[: i + 1]]
        history = values[: i + 1]
        weight_sum = weights.sum()
        sum_sq_dev = weights @ (history - weights @ history / weight_sum) ** 2
        # Compute sum(w)**2 - sum(w**2) as the equivalent sum of pairwise products.
        pairwise_sum = 2 * weights[1:] @ np.cumsum(weights[:-1])
        result[i] = (
            math.sqrt(weight_sum * sum_sq_dev / pairwise_sum)
            if np.ptp(history)
            else 0.0
        )
    return result


def rolling(values, width, statistic, ticks=None):
    ticks = np.arange(len(values)) if ticks is None else np.asarray(ticks)
    result = np.full(len(values), NAN)
    if len(values) >= width:
        is_contiguous = (
            ticks[width - 1 :] - ticks[: len(values) - width + 1] == width - 1
        )
        windows = np.lib.stride_tricks.sliding_window_view(values, width)
        result[width - 1 :] = np.where(is_contiguous, statistic(windows), NAN)
    return result


def rolling_sums(values, width, ticks=None):
    return rolling(values, width, lambda windows: windows.sum(axis=1), ticks)


def rolling_deviations(values, width, ticks=None):
    def compute_stds(windows):
        return np.where(np.ptp(windows, axis=1) == 0, 0.0, windows.std(axis=1, ddof=1))

    return rolling(values, width, compute_stds, ticks)


def normalized_returns(returns, ticks=None):
    features = {"nr_1": safe_divide(returns, rolling_deviations(returns, 2, ticks))}
    for days in (21, 63, 126, 252):
        volatility = rolling_deviations(returns, days, ticks) * math.sqrt(days)
        features[f"nr_{days}"] = safe_divide(
            rolling_sums(returns, days, ticks), volatility
        )
    return features


def position(trend):
    return trend * np.exp(-(trend**2) / 4) / 0.89


def trend_columns(returns, speeds=SPEEDS, price_window=63, signal_window=252):
    price = prices(returns)
    columns = {"price": price}
    for short, long in speeds:
        means = {
            f"mean_{scale}": ewm_means(price, 1 - 1 / scale) for scale in (short, long)
        }
        macd = means[f"mean_{short}"] - means[f"mean_{long}"]
        q = safe_divide(macd, rolling_deviations(price, price_window))
        y = safe_divide(q, rolling_deviations(q, signal_window))
        columns |= means | {
            f"macd_{short}_{long}": macd,
            f"q_{short}": q,
            f"y_{short}": y,
        }
    scores = zip(*(columns[f"y_{short}"] for short, _ in speeds))
    trend = np.array([mean_of(day_scores) for day_scores in scores])
    return columns | {"trend": trend, "position": position(trend)}


def exposures(positions, sigmas):
    return {
        "same_day": safe_divide(positions * 0.15, sigmas),
        "lagged": previous(safe_divide(positions * 0.15, sigmas * math.sqrt(252))),
    }


def growth(returns):
    with np.errstate(all="ignore"):
        return np.cumprod(1 + np.nan_to_num(returns))


def drawdowns(returns):
    equity = growth(returns)
    return safe_divide(equity, np.maximum(np.maximum.accumulate(equity), 1)) - 1


def metrics(returns, n_days=None):
    returns = np.asarray(returns, float)
    n_days = len(returns) if n_days is None else n_days
    r = returns[~np.isnan(returns)]
    names = [
        "sharpe",
        "annual_return",
        "annual_volatility",
        "max_drawdown",
        "sortino",
        "calmar",
    ]
    counts = {"n_days": n_days, "n_returns": len(r)}
    if not len(r):
        return counts | dict.fromkeys(names, NAN)
    final_equity = growth(r)[-1]
    max_drawdown = drawdowns(r).min()
    with np.errstate(over="ignore"):
        annual_return = (
            finite_or_nan(final_equity ** (252 / n_days) - 1)
            if final_equity >= 0
            else NAN
        )
    values = [
        safe_divide(r.mean() * math.sqrt(252), sample_std(r)),
        annual_return,
        sample_std(r) * math.sqrt(252),
        max_drawdown,
        safe_divide(
            r.mean() * math.sqrt(252), math.sqrt(np.mean(np.minimum(r, 0) ** 2))
        ),
        safe_divide(annual_return, abs(max_drawdown)),
    ]
    return counts | dict(zip(names, values))


def auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1]
    negatives = scores[labels == -1]
    u_statistic = sum(
        (score > negatives).sum() + (score == negatives).sum() / 2
        for score in positives
    )
    return safe_divide(u_statistic, len(positives) * len(negatives))


def sigmoid(values):
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


def lstm_hidden_states(layer, inputs):
    """Return the hidden state after each step. ``inputs`` has shape (step, ..., feature)."""
    return np.array(
        [hidden for hidden, _ in lstm_hidden_and_cell_states(layer, inputs)]
    )


def lstm_hidden_and_cell_states(layer, inputs):
    units = layer["units"]
    kernel, recurrent = (
        np.reshape(layer[name], (-1, 4 * units)) for name in ("kernel", "recurrent")
    )
    h = c = np.zeros((*inputs.shape[1:-1], units))
    for x in inputs:
        i, f, g, o = np.split(x @ kernel + h @ recurrent + layer["bias"], 4, axis=-1)
        c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
        h = sigmoid(o) * np.tanh(c)
        yield h, c


def stacked_forecasts(layers, windows):
    *lstm_layers, output_layer = sorted(layers, key=lambda layer: layer["layer_no"])
    states = np.array(windows, float).reshape(-1, 63).T[:, :, None]
    for layer in lstm_layers:
        states = lstm_hidden_states(layer, states)
    return states[-1] @ output_layer["kernel"] + output_layer["bias"][0]
