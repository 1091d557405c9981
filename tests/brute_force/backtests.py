"""Backtests of the trend rule and of external signals and scores."""

import math
from collections import defaultdict
from itertools import groupby, product

import numpy as np

from tests.brute_force import formulas as f
from tests.brute_force import series, trends
from tests.brute_force.formulas import NAN, column, group_rows, is_finite
from tests.brute_force.tables import VARIANTS


def _group_returns_by_date(t, returns_fn, assets=None):
    """Apply ``returns_fn`` to each asset's daily rows and group the finite values by calendar date."""
    values = defaultdict(list)
    for asset, days in t.series.items():
        if assets is None or asset in assets:
            for day, value in zip(days, returns_fn(days), strict=True):
                if is_finite(value):
                    values[day["trade_date"]].append(value)
    return [values[date] for date in t.calendar]


def _portfolio_metrics(t, returns_fn, assets=None):
    return f.metrics(
        [f.mean_of(values) for values in _group_returns_by_date(t, returns_fn, assets)]
    )


def _traded_days_by_asset(t):
    traded = [day for day in t.days.values() if is_finite(day["lagged"])]
    return group_rows(traded, "asset", order="trade_date").items()


def vol_target_return(t):
    for variant, day in product(VARIANTS, t.days.values()):
        yield day | {
            "variant": variant,
            "exposure": day[f"exposure_{variant}"],
            "strat_ret": day[variant],
        }


def portfolio_return(t):
    for variant in VARIANTS:
        asset_returns = _group_returns_by_date(t, lambda days: column(days, variant))
        returns = [f.mean_of(values) for values in asset_returns]
        for date, values, ret, equity in zip(
            t.calendar, asset_returns, returns, f.growth(returns)
        ):
            curve = {
                "port_ret": ret,
                "equity": equity if values else NAN,
                "cum_ret": equity - 1,
            }
            yield {
                "variant": variant,
                "trade_date": date,
                "n_assets": len(values),
            } | curve


def momentum_backtest(t):
    for variant, days in group_rows(portfolio_return(t), "variant").items():
        yield {"variant": variant} | f.metrics(column(days, "port_ret"))


def yearly_performance(t):
    days = [day | {"trade_year": day["trade_date"].year} for day in portfolio_return(t)]
    for year_rows in group_rows(days, "variant", "trade_year").values():
        yield year_rows[0] | f.metrics(column(year_rows, "port_ret"))


def monthly_portfolio(t):
    for variant, days in group_rows(portfolio_return(t), "variant").items():
        active_days = [
            day | {"month": f.month_end(day["trade_date"])}
            for day in days
            if day["n_assets"]
        ]
        for month in f.month_ends(days[0]["trade_date"], days[-1]["trade_date"]):
            latest = (
                [{"port_ret": NAN, "equity": NAN}]
                + [d for d in active_days if d["trade_date"] <= month]
            )[-1]
            factors = [
                1 + day["port_ret"] for day in active_days if day["month"] == month
            ]
            closing = {"last_ret": latest["port_ret"], "equity": latest["equity"]}
            yield {
                "variant": variant,
                "month_end": month,
                "month_ret": math.prod(factors or [NAN]) - 1,
            } | closing


def rule_strategy_run(t):
    outputs = [
        (series.asset_summary, True, "start_date"),
        (series.monthly_asset_panel, True, "month_end"),
        (trends.signal_table, True, "trade_date"),
        (vol_target_return, True, "trade_date"),
        (portfolio_return, False, "trade_date"),
        (monthly_portfolio, False, "month_end"),
        (momentum_backtest, False, None),
    ]
    for query, has_assets, date_col in outputs:
        rows = list(query(t))
        dates = [row[date_col] for row in rows if date_col]
        yield {
            "output_name": query.__name__,
            "n_rows": len(rows),
            "n_assets": len({row["asset"] for row in rows}) if has_assets else None,
            "first_date": min(dates, default=None),
            "last_date": max(dates, default=None),
        }


def file_portfolios(t):
    days = [
        {"file_id": file_id, "trade_date": date, "n_columns": len(cells)}
        | {
            "port_ret": f.mean_of(
                f.safe_divide(cell["ret"] * cell["position"] * 0.15, cell["sigma"])
                for cell in cells
            )
        }
        for (file_id, date), cells in t.file_days.items()
    ]
    for rows in group_rows(days, "file_id", order="trade_date").values():
        returns = column(rows, "port_ret")
        f.assign_columns(
            rows,
            equity=np.where(np.isnan(returns), NAN, f.growth(returns)),
            cum_ret=f.growth(returns) - 1,
        )
    return days


def file_backtest(t):
    for rows in group_rows(file_portfolios(t), "file_id", order="trade_date").values():
        yield rows[0] | {"n_assets": rows[0]["n_columns"]} | f.metrics(
            column(rows, "port_ret")
        )


def target_positions(t):
    as_of = max(t.calendar, default=None)
    holdings = [
        d
        for d in t.days.values()
        if d["trade_date"] == as_of and is_finite(d["position"]) and d["sigma"] > 0
    ]
    for day in holdings:
        exposure = day["position"] * 0.15 / (day["sigma"] * math.sqrt(252))
        yield day | {"exposure": exposure, "weight": exposure / len(holdings)}


def asset_class_backtest(t):
    for (name, codes), variant in product(t.classes.items(), VARIANTS):
        if assets := codes & t.series.keys():
            report = _portfolio_metrics(t, lambda days: column(days, variant), assets)
            yield {
                "asset_class": name,
                "variant": variant,
                "n_assets": len(assets),
            } | report


def asset_backtest(t):
    for asset, days in _traded_days_by_asset(t):
        yield {"asset": asset, "strategy": "trend"} | f.metrics(column(days, "lagged"))
        yield {"asset": asset, "strategy": "hold"} | f.metrics(column(days, "ret"))


def backtest_parameter_sweep(t):
    speeds = {"fast": "y_8", "medium": "y_16", "slow": "y_32", "blend": "trend"}
    for speed, lag, scaling in product(speeds, (0, 1), ("none", "daily", "annual")):

        def compute_returns(days):
            exposure = f.position(column(days, speeds[speed]))
            if scaling != "none":
                sigma = column(days, "sigma") * (
                    math.sqrt(252) if scaling == "annual" else 1
                )
                exposure = f.safe_divide(exposure * 0.15, sigma)
            return column(days, "ret") * (f.previous(exposure) if lag else exposure)

        yield {"speed": speed, "lag_obs": lag, "scaling": scaling} | _portfolio_metrics(
            t, compute_returns
        )


def turnover_cost_backtest(t):
    def compute_turnover(days):
        exposure = column(days, "exposure_lagged")
        return np.abs(exposure - np.nan_to_num(f.previous(exposure)))

    mean_turnover = f.mean_of(
        map(f.mean_of, _group_returns_by_date(t, compute_turnover))
    )
    for cost_bps in (0, 1, 2, 5, 10):
        report = _portfolio_metrics(
            t,
            lambda days: column(days, "lagged")
            - compute_turnover(days) * cost_bps / 10_000,
        )
        yield {"cost_bps": cost_bps, "mean_turnover": mean_turnover} | report


def rolling_strategy_risk(t):
    for _, days in _traded_days_by_asset(t):
        volatility = f.rolling_deviations(column(days, "lagged"), 252) * math.sqrt(252)
        sharpe = f.safe_divide(f.rolling_sums(column(days, "lagged"), 252), volatility)
        for i in range(251, len(days)):
            yield days[i] | {"realized_vol": volatility[i], "sharpe": sharpe[i]}


def drawdown_episodes(t):
    for asset, days in _traded_days_by_asset(t):
        drawdowns = f.drawdowns(column(days, "lagged"))
        dates = [day["trade_date"] for day in days] + [None]
        for in_drawdown, episode in groupby(
            range(len(days)), key=lambda i: drawdowns[i] < -1e-9
        ):
            if in_drawdown:
                episode = list(episode)
                depth = drawdowns[episode].min()
                yield {
                    "asset": asset,
                    "start_date": dates[episode[0]],
                    "n_days": len(episode),
                    "trough_date": next(
                        dates[i] for i in episode if drawdowns[i] - depth <= 1e-12
                    ),
                    "depth": depth,
                    "recovery_date": dates[episode[-1] + 1],
                }


def forecast_backtest(t):
    signals = {
        (row["asset"], row["trade_date"]): row["signal_value"]
        for row in t.signals
        if row["split"] == "test"
    }
    for variant in VARIANTS:

        def compute_returns(days):
            positions = np.array(
                [signals.get((day["asset"], day["trade_date"]), NAN) for day in days]
            )
            return f.exposures(positions, column(days, "sigma"))[variant] * column(
                days, "ret"
            )

        yield {"variant": variant} | _portfolio_metrics(t, compute_returns)


def _probability_series(t):
    matched = [
        t.days[key] | row
        for row in t.scored
        if (key := (row["asset"], row["trade_date"])) in t.days
    ]
    for days in group_rows(matched, "run_id", "asset", order="trade_date").values():
        ret = column(days, "ret")
        score = column(days, "score")
        same_day = ret * f.exposures(score, f.ewm_stds(ret, 59 / 61))["same_day"]
        f.assign_columns(
            days,
            same_day=same_day,
            lagged=ret * f.exposures(2 * score - 1, column(days, "sigma"))["lagged"],
        )
        yield days


def probability_backtest(t):
    for days, variant in product(_probability_series(t), VARIANTS):
        yield days[0] | {"variant": variant} | f.metrics(column(days, variant))


def compare_strategies(t):
    period = group_rows(portfolio_return(t), "variant")["same_day"][-831:]
    for days in _probability_series(t):
        days = [day for day in days if day["trade_date"] >= period[0]["trade_date"]]
        rule_days = [
            day for day in period if days and day["trade_date"] >= days[0]["trade_date"]
        ]
        rule_equity = dict(
            zip(
                (day["trade_date"] for day in rule_days),
                f.growth(column(rule_days, "port_ret")),
            )
        )
        for day, model_equity in zip(days, f.growth(column(days, "same_day"))):
            yield day | {
                "model_cum_ret": model_equity - 1,
                "rule_cum_ret": rule_equity[day["trade_date"]] - 1,
            }


def rule_returns(t, speeds, windows, span):
    """Compute the lagged portfolio return on each calendar date for the given trend rule parameters."""

    def compute_returns(days):
        ret = column(days, "ret")
        sigma = f.ewm_stds(ret, (span - 1) / (span + 1), [day["tick"] for day in days])
        return (
            ret
            * f.exposures(f.trend_columns(ret, speeds, *windows)["position"], sigma)[
                "lagged"
            ]
        )

    return np.array(
        [f.mean_of(values) for values in _group_returns_by_date(t, compute_returns)]
    )


def walk_forward_rule_choice(t):
    rules = list(product((1, 2), ((63, 252), (21, 126)), (60, 20)))
    daily_returns = [
        rule_returns(t, factor * np.array(f.SPEEDS), windows, span)
        for factor, windows, span in rules
    ]
    years = np.array([date.year for date in t.calendar])
    for year in np.unique(years):
        sharpes = np.array(
            [f.metrics(returns[years < year])["sharpe"] for returns in daily_returns]
        )
        best_rule_no = np.argmax(
            sharpes >= np.nan_to_num(sharpes, nan=-np.inf).max() - 1e-9
        )
        for rule_no, ((factor, windows, span), returns) in enumerate(
            zip(rules, daily_returns)
        ):
            year_returns = returns[(years == year) & ~np.isnan(returns)]
            yield {
                "rule_no": rule_no,
                "trade_year": year,
                "speed_factor": factor,
                "price_window": windows[0],
                "signal_window": windows[1],
                "span": span,
                "n_returns": len(year_returns),
                "year_ret": np.prod(1 + year_returns) - 1 if len(year_returns) else NAN,
                "prior_sharpe": sharpes[rule_no],
                "chosen": rule_no == best_rule_no,
            }
