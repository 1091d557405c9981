"""Loading, validating, merging and reshaping the raw inputs."""

import string
from collections import Counter

from tests.brute_force import formulas as f
from tests.brute_force import series
from tests.brute_force.formulas import NAN, group_rows, is_finite


def read_panel(t):
    return t.cells


def validate_panel_files(t):
    return [line for line in t.lines if line["reason"]]


def read_assets(t):
    columns = ["asset", "asset_class", "description"]
    row_counts = Counter(
        tuple(row[name] or None for name in columns)
        for row in t.rows("asset_list")
        if row["asset"]
    )
    listing_counts = Counter(asset for asset, _, _ in row_counts)
    return [
        dict(zip(columns, row), copies=n, listings=listing_counts[row[0]])
        for row, n in row_counts.items()
    ]


def merge_returns(t):
    return t.panel


def backfill_from_files(t):
    sorted_cells = sorted(
        t.cells, key=lambda cell: (cell["file_id"], cell["asset_ord"])
    )
    archive = {
        (cell["asset"], cell["trade_date"]): cell
        for cell in sorted_cells
        if is_finite(cell["ret"])
    }
    for key, cell in archive.items():
        if key not in t.days:
            yield cell | {
                "outcome": "inserted",
                "file_ret": cell["ret"],
                "feed_ret": NAN,
            }
        elif abs(t.days[key]["ret"] - cell["ret"]) > 1e-9:
            yield cell | {
                "outcome": "conflict",
                "file_ret": cell["ret"],
                "feed_ret": t.days[key]["ret"],
            }


def to_wide(t):
    codes = sorted(t.series)
    for start in range(0, len(codes), 60):
        for date in t.calendar:
            rets = [
                t.days.get((asset, date), {}).get("ret")
                for asset in codes[start : start + 60]
            ]
            if any(ret is not None for ret in rets):
                yield {
                    "sheet": start // 60,
                    "trade_date": date,
                    "first_asset": codes[start],
                    "rets": rets,
                }


def summary_sheets(t):
    titles = [
        "Asset",
        "Start",
        "Mean",
        "Std",
        "Skew",
        "Kurt",
        "Sharpe Ratio",
        "ASSET_CLASS",
        "FUTURES",
    ]
    columns = [
        "asset",
        "start_date",
        "mean",
        "std",
        "skew",
        "kurt",
        "sharpe",
        "asset_class",
        "description",
    ]
    summary = [
        row | {"start_date": row["start_date"].isoformat()}
        for row in series.asset_summary(t)
    ]
    for start in range(0, len(summary), 60):
        for line_no, (title, name) in enumerate(zip(titles, columns)):
            cells = {
                "numbers" if 2 <= line_no <= 6 else "texts": [
                    row[name] for row in summary[start : start + 60]
                ]
            }
            yield {
                "sheet": start // 60,
                "line_no": line_no,
                "statistic": title,
                "texts": None,
                "numbers": None,
            } | cells


def profile_panel(t):
    for asset, rows in group_rows(t.feed, "asset").items():
        dates = {day["trade_date"] for day in t.series.get(asset, [])}
        first, last = min(dates, default=None), max(dates, default=None)
        yield {
            "asset": asset,
            "n_rows": len(rows),
            "n_records": len({row["record_id"] for row in rows}),
            "n_undated": len(
                {row["record_id"] for row in rows if row["trade_date"] is None}
            ),
            "n_days": len({row["trade_date"] for row in rows} - {None}),
            "n_obs": len(dates),
            "start_date": first,
            "end_date": last,
            "n_gaps": (
                sum(first < date < last and date not in dates for date in t.calendar)
                if dates
                else 0
            ),
        }


def unmatched_assets(t):
    def normalize_code(code):
        return "".join(
            c.lower() if c in string.ascii_uppercase else c for c in code.strip(" ")
        )

    in_feed = {row["asset"] for row in t.feed}
    in_list = {row["asset"] for row in t.rows("asset_list")} - {None}
    for codes, other_codes, other_table in (
        (in_feed, in_list, "asset_list"),
        (in_list, in_feed, "daily_returns"),
    ):
        normalized_counts = Counter(map(normalize_code, other_codes))
        for code in codes - other_codes:
            yield {
                "asset": code,
                "missing_from": other_table,
                "near_matches": normalized_counts[normalize_code(code)],
            }


def select_series(t):
    return [
        day for day in t.days.values() if day["asset"] in t.classes.get("currency", ())
    ]


def align_series(t):
    signals = {(row["asset"], row["trade_date"]): row for row in t.signals}
    for key in signals.keys() | t.days.keys():
        side = (
            "signals" if key not in t.days else "both" if key in signals else "returns"
        )
        yield {"side": side, "ret": NAN, "signal_value": NAN} | t.days.get(
            key, {}
        ) | signals.get(key, {})


def reindex_calendar(t):
    for asset in {row["asset"] for row in t.feed}:
        for date, cal_idx in t.calendar.items():
            ret = t.days.get((asset, date), {}).get("ret")
            yield {"asset": asset, "trade_date": date, "cal_idx": cal_idx, "ret": ret}


def resample_month_end(t):
    for asset, rows in group_rows(t.signals, "asset", order="trade_date").items():
        closes = {
            f.month_end(r["trade_date"]): r["signal_value"]
            for r in rows
            if is_finite(r["signal_value"])
        }
        filled = None
        for month in f.month_ends(rows[0]["trade_date"], rows[-1]["trade_date"]):
            filled = closes.get(month, filled)
            yield {
                "asset": asset,
                "month_end": month,
                "month_value": closes.get(month),
                "filled_value": filled,
            }
