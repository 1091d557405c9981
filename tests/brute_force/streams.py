"""Expected output tables of the streaming jobs after all input has been processed."""

import math

from tests.brute_force import backtests, evaluation
from tests.brute_force import formulas as f
from tests.brute_force.formulas import NAN, column, group_rows, is_finite


def stream_return_ingest(t):
    records = [
        row | {"received_date": row["received_at"].date()}
        for row in f.distinct(t.feed, "record_id")
    ]
    for date, rows in group_rows(records, "received_date").items():
        delays = [(date - row["trade_date"]).days for row in rows if row["trade_date"]]
        yield {
            "received_date": date,
            "n_records": len(rows),
            "n_assets": len({row["asset"] for row in rows}),
            "n_undated": len(rows) - len(delays),
            "n_missing": sum(not is_finite(row["ret"]) for row in rows),
            "n_late": sum(delay > 0 for delay in delays),
            "max_delay_days": max(delays, default=None),
        }


def stream_monthly_returns(t):
    daily_rows = [
        row | {"month_end": f.month_end(row["trade_date"])} for row in t.days.values()
    ]
    for rows in group_rows(
        daily_rows, "asset", "month_end", order="trade_date"
    ).values():
        returns = column(rows, "ret")
        yield rows[0] | {
            "n_obs": len(rows),
            "last_ret": returns[-1],
            "month_ret": math.prod(1 + returns) - 1,
        }


def stream_volatility(t):
    return [rows[-1] | {"n_obs": len(rows)} for rows in t.series.values()]


def stream_positions(t):
    for rows in t.series.values():
        yield rows[-1] | {
            "previous_position": rows[-2]["position"] if len(rows) > 1 else NAN
        }


def stream_portfolio_return(t):
    daily_rows = group_rows(backtests.portfolio_return(t), "variant")["lagged"]
    f.assign_columns(daily_rows, drawdown=f.drawdowns(column(daily_rows, "port_ret")))
    return daily_rows


def stream_classification_metrics(t):
    scores = [
        row | {"month_start": row["trade_date"].replace(day=1)}
        for row in evaluation.labeled_scores(t)
    ]
    confusion_cells = {"tp": (1, 1), "fn": (1, -1), "fp": (-1, 1), "tn": (-1, -1)}
    for rows in group_rows(scores, "run_id", "month_start").values():
        counts = {
            name: evaluation.cell(rows, *labels)
            for name, labels in confusion_cells.items()
        }
        yield rows[0] | counts | {"accuracy": (counts["tp"] + counts["tn"]) / len(rows)}


def stream_signal_forecast(t):
    valid_rows = [row for row in t.signals if is_finite(row["signal_value"])]
    windows = [
        rows[-63:]
        for rows in group_rows(valid_rows, "asset", order="trade_date").values()
        if len(rows) >= 63
    ]
    forecasts = f.stacked_forecasts(
        t.rows("forecaster_layers"), [column(w, "signal_value") for w in windows]
    )
    for window, forecast in zip(windows, forecasts):
        date_range = {
            "first_date": window[0]["trade_date"],
            "last_date": window[-1]["trade_date"],
        }
        yield {"asset": window[0]["asset"], "forecast": forecast} | date_range
