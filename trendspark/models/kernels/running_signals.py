"""Incremental price, volatility and trend for one asset, computed in date order from a fixed-size state."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Block length in ticks, short enough to keep the inverse decay weights far from overflow.
_BLOCK_TICKS = 256


class SignalTracker:
    """Updates signal states. Volatility weights shrink by ``decay`` per tick; trend requires ``speeds``.

    Ticks are the dates of ``calendar`` (day numbers) if given, and otherwise the asset's own observations.
    """

    def __init__(
        self,
        decay: float,
        speeds: Sequence[tuple[int, int]] = (),
        price_window: int = 2,
        signal_window: int = 2,
        calendar: np.ndarray | None = None,
    ):
        self._decay, self._calendar = decay, calendar
        self._mean_decays = 1 - 1 / np.reshape(speeds, (-1, 2, 1, 1))
        self._record = np.dtype(
            [
                ("n_obs", "<i8"),
                ("last_day", "<i8"),
                ("growth", "<f8"),
                ("extremes", "<f8", 2),
                ("return_sums", "<f8", 4),
                ("price_sums", "<f8", (len(speeds), 2, 2)),
                ("prices", "<f8", (price_window - 1,)),
                ("scaled_gaps", "<f8", (len(speeds), signal_window - 1)),
            ]
        )

    def advance(
        self, saved_state: bytes | None, days: np.ndarray, returns: np.ndarray
    ) -> tuple[bytes | None, np.ndarray]:
        """Return the new state and rows of price, daily volatility and trend for ``days``, NaN where undefined."""
        if not len(days):
            return saved_state, np.empty((3, 0))
        initial_state = (0, days[0], 1, (np.inf, -np.inf), 0, 0, np.nan, np.nan)
        state = (
            np.frombuffer(saved_state, self._record).copy()
            if saved_state
            else np.array([initial_state], self._record)
        )[0]
        with np.errstate(all="ignore"):
            prices = np.cumprod(np.append(state["growth"], 1 + returns))[1:]
            state["growth"] = prices[-1]
            if not state["n_obs"]:
                prices[0] = 1
            measures = np.array(
                [
                    prices,
                    self._deviations(state, days, returns),
                    self._trends(state, prices),
                ]
            )
        state["n_obs"] += len(days)
        state["last_day"] = days[-1]
        return state.tobytes(), measures

    def _deviations(
        self, state: np.void, days: np.ndarray, returns: np.ndarray
    ) -> np.ndarray:
        """Compute EWM volatility. Each return is compared with the prior mean, so constant returns give exactly 0."""
        ticks = np.arange(1, len(days) + 1)
        if self._calendar is not None:
            ticks = np.searchsorted(self._calendar, days) - np.searchsorted(
                self._calendar, state["last_day"]
            )
        sums = state["return_sums"]
        initial_sums = state["return_sums"][:2, None].copy()
        totals = _update_decayed_sums(
            sums[:2], np.array([np.ones(len(days)), returns]), ticks, self._decay
        )
        prev_weights, prev_totals = np.hstack([initial_sums, totals[:, :-1]])
        running_min = np.minimum.accumulate(np.append(state["extremes"][0], returns))
        running_max = np.maximum.accumulate(np.append(state["extremes"][1], returns))
        state["extremes"] = running_min[-1], running_max[-1]
        deviations = np.nan_to_num(
            returns
            - (prev_totals / prev_weights).clip(running_min[:-1], running_max[:-1])
        )
        prev_weights *= self._decay ** np.diff(ticks, prepend=0)
        terms = np.array([prev_weights / totals[0] * deviations**2, prev_weights])
        sum_squares, pair_weights = _update_decayed_sums(
            sums[2:], terms, ticks, self._decay ** np.array([[1], [2]])
        )
        return np.sqrt(_safe_divide(sum_squares * totals[0], 2 * pair_weights))

    def _trends(self, state: np.void, prices: np.ndarray) -> np.ndarray:
        terms = np.array([prices, np.ones(len(prices))])
        ticks = np.arange(1, len(prices) + 1)
        sums = _update_decayed_sums(
            state["price_sums"], terms, ticks, self._mean_decays
        )
        means = sums[:, :, 0] / sums[:, :, 1]
        scaled_macd = _safe_divide(
            means[:, 0] - means[:, 1], _update_rolling_std(state["prices"], prices)
        )
        scores = _safe_divide(
            scaled_macd, _update_rolling_std(state["scaled_gaps"], scaled_macd)
        )
        return np.nansum(scores, axis=0) / np.count_nonzero(~np.isnan(scores), axis=0)


def _update_decayed_sums(
    state: np.ndarray, terms: np.ndarray, ticks: np.ndarray, decay: np.ndarray | float
) -> np.ndarray:
    """Return decayed running sums along the last axis, advancing ``state`` in place from tick 0 to the last tick."""
    sums = np.empty((*state.shape, len(ticks)))
    state_tick = 0
    for block in np.split(
        np.arange(len(ticks)), 1 + np.flatnonzero(np.diff(ticks // _BLOCK_TICKS))
    ):
        first_tick = ticks[block[0]]
        inverse_decay = decay ** (first_tick - ticks[block])
        decayed_state = state[..., None] * decay ** (first_tick - state_tick)
        sums[..., block] = (
            decayed_state + np.cumsum(terms[..., block] * inverse_decay, axis=-1)
        ) / inverse_decay
        state[...], state_tick = sums[..., block[-1]], ticks[block[-1]]
    return sums


def _update_rolling_std(tail: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the trailing standard deviation at each value, exactly 0 if constant. Updates ``tail`` in place."""
    lookback = tail.shape[-1]
    combined = np.concatenate([tail, values], axis=-1)
    tail[...] = combined[..., -lookback:]
    change_counts = np.cumsum(np.diff(combined, prepend=0) != 0, axis=-1)
    rolling_std = sliding_window_view(combined, lookback + 1, axis=-1).std(
        axis=-1, ddof=1
    )
    return np.where(
        change_counts[..., lookback:] > change_counts[..., :-lookback], rolling_std, 0
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.where(denominator == 0, np.nan, numerator / denominator)
