"""Per-asset prices, volatilities and statistics."""

import math

import numpy as np

from tests.brute_force import formulas as f
from tests.brute_force.formulas import NAN, column, group_rows

WIDTHS = (21, 63, 126, 252)


def _with_columns(t, columns_fn):
    for days in t.series.values():
        days = [dict(day) for day in days]
        f.assign_columns(days, **columns_fn(column(days, "ret"), column(days, "tick")))
        yield from days


def _pct_changes(ret):
    return f.safe_divide(f.prices(ret), f.previous(f.prices(ret))) - 1


def price_index(t):
    return _with_columns(t, lambda ret, _: {"pct_change": _pct_changes(ret)})


def rolling_sum(t):
    return _with_columns(
        t,
        lambda ret, ticks: {f"sum_{n}": f.rolling_sums(ret, n, ticks) for n in WIDTHS},
    )


def rolling_std(t):
    def compute_volatilities(ret, ticks):
        scaled = {
            f"vol_{n}": f.rolling_deviations(ret, n, ticks) * math.sqrt(n)
            for n in WIDTHS
        }
        return scaled | {"vol_2": f.rolling_deviations(ret, 2, ticks)}

    return _with_columns(t, compute_volatilities)


def ewm_mean(t):
    return t.days.values()


def ex_ante_volatility(t):
    return t.days.values()


def ewm_std(t):
    days = _with_columns(
        t, lambda ret, _: {"std_observation": f.ewm_stds(ret, 59 / 61)}
    )
    return [day | {"std_calendar": day["sigma"]} for day in days]


def equity_curve(t):
    for days in group_rows(t.panel, "asset", order="trade_date").values():
        for day, equity in zip(days, f.growth(column(days, "ret"))):
            yield day | {
                "equity": NAN if math.isnan(day["ret"]) else equity,
                "cum_ret": equity - 1,
            }


def performance_report(t):
    for asset, days in group_rows(t.panel, "asset", order="trade_date").items():
        yield {"asset": asset} | f.metrics(column(days, "ret"))


def annualized_moments(t):
    for asset, days in t.series.items():
        changes = _pct_changes(column(days, "ret"))
        changes = changes[~np.isnan(changes)]
        n = len(changes)
        mean = f.mean_of(changes) * 252
        std = f.sample_std(changes) * math.sqrt(252)
        skew = kurt = NAN
        if n >= 3 and std > 0:
            m2, m3, m4 = (
                np.mean((changes - changes.mean()) ** power) for power in (2, 3, 4)
            )
            skew = m3 / m2**1.5 * math.sqrt(n * (n - 1)) / (n - 2)
            kurt = f.safe_divide(
                ((n + 1) * (m4 / m2**2 - 3) + 6) * (n - 1), (n - 2) * (n - 3)
            )
        moments = {
            "mean": mean,
            "std": std,
            "sharpe": f.safe_divide(mean, std),
            "skew": skew,
            "kurt": kurt,
        }
        yield {
            "asset": asset,
            "start_date": days[0]["trade_date"],
            "n_changes": n,
        } | moments


def asset_summary(t):
    moments = {row["asset"]: row for row in annualized_moments(t)}
    sort_cols = ["asset_class", "description", "asset"]
    listings = [row for row in t.rows("asset_list") if row["asset"] in moments]
    listings.sort(
        key=lambda row: [(row[name] is None, row[name] or "") for name in sort_cols]
    )
    for row_no, listing in enumerate(listings, 1):
        row = moments[listing["asset"]]
        rounded = {
            name: np.round(row[name], 4)
            for name in ("mean", "std", "skew", "kurt", "sharpe")
        }
        yield row | listing | rounded | {"row_no": row_no}


def monthly_asset_panel(t):
    for days in t.series.values():
        for month_idx, month in enumerate(
            f.month_ends(days[0]["trade_date"], days[-1]["trade_date"])
        ):
            latest = [day for day in days if day["trade_date"] <= month][-1]
            yield latest | {
                "month_end": month,
                "price": latest["price"] if month_idx else 1.0,
            }
