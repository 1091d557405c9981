"""Reference implementations of the trend signals and their intermediate steps."""

import datetime

from tests.brute_force.formulas import NAN, group_rows, is_finite
from tests.brute_force.tables import get_latest_records


def macd(t):
    return t.days.values()


def normalized_macd(t):
    return t.days.values()


def signal_table(t):
    return t.days.values()


def accumulated_trend_score(t):
    return [cell for line in t.file_days.values() for cell in line]


def refresh_signal_table(t):
    cutoff = datetime.datetime(2024, 7, 1)
    existing_rows = get_latest_records(
        [row for row in t.feed if row["received_at"] < cutoff]
    )
    existing_keys = {
        (row["asset"], row["trade_date"])
        for row in existing_rows
        if is_finite(row["ret"])
    }
    new_rows = [
        row for row in t.feed if row["received_at"] >= cutoff and row["trade_date"]
    ]
    start_dates = {
        asset: rows[0]["trade_date"]
        for asset, rows in group_rows(new_rows, "asset", order="trade_date").items()
    }
    for asset, date in existing_keys | t.days.keys():
        if asset not in start_dates or date < start_dates[asset]:
            continue
        if (asset, date) in t.days:
            yield t.days[asset, date] | {
                "outcome": "rewritten" if (asset, date) in existing_keys else "inserted"
            }
        else:
            null_values = dict.fromkeys(["price", "trend", "position"], NAN)
            yield {
                "asset": asset,
                "trade_date": date,
                "outcome": "deleted",
            } | null_values
