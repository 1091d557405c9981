"""Individual steps of the larger queries."""

from collections import Counter

import numpy as np

from tests.brute_force import evaluation, series
from tests.brute_force import formulas as f
from tests.brute_force.formulas import NAN, column, group_rows, is_finite
from tests.brute_force.tables import parse_iso_date

METRICS = [
    "sharpe",
    "annual_return",
    "annual_volatility",
    "max_drawdown",
    "sortino",
    "calmar",
]

series_start = sample_skew_kurtosis = series.annualized_moments
sharpe_ratio = annual_return = annual_volatility = series.performance_report
max_drawdown = sortino_ratio = calmar_ratio = write_report = series.performance_report


def drop_missing(t):
    return t.days.values()


def slice_rows(t):
    return [day for days in t.series.values() for day in days[-831:]]


def pct_change(t):
    for asset, days in t.series.items():
        by_month = group_rows(
            [day | {"month_end": f.month_end(day["trade_date"])} for day in days],
            "month_end",
        )
        has_base = None
        for month_end in f.month_ends(days[0]["trade_date"], days[-1]["trade_date"]):
            factor = np.prod(1 + column(by_month[month_end], "ret"))
            yield {
                "asset": asset,
                "month_end": month_end,
                "pct_change": factor - 1 if has_base else NAN,
            }
            has_base = has_base is not False and bool(factor)


def forward_fill(t):
    for rows in group_rows(t.signals, "asset", order="trade_date").values():
        latest = NAN
        for row in rows:
            latest = row["signal_value"] if is_finite(row["signal_value"]) else latest
            yield row | {"signal_value": latest}


def parse_format_date(t):
    for line in t.rows("panel_lines"):
        date = parse_iso_date(line["line_text"].split(",")[0])
        yield line | {"trade_date": date, "date_text": date and date.isoformat()}


def business_month_end(t):
    return [
        {"trade_date": date, "cal_idx": idx, "month_end": f.month_end(date)}
        for date, idx in t.calendar.items()
    ]


def round_stats(t):
    return [
        row | {name: np.round(row[name], 4) for name in METRICS}
        for row in series.performance_report(t)
    ]


def threshold_direction(t):
    return [
        row | {"prediction": 1 if row["score"] > 0.5 else -1}
        for row in evaluation.labeled_scores(t)
    ]


def sort_report(t):
    def sort_key(row):
        return [
            (row[name] is None, row[name] or "")
            for name in ("asset_class", "description", "asset")
        ]

    return [
        row | {"row_no": row_no}
        for row_no, row in enumerate(sorted(t.rows("asset_list"), key=sort_key), 1)
    ]


def join_asset_metadata(t):
    reports = {row["asset"]: row for row in series.performance_report(t)}
    listings = f.distinct(t.rows("asset_list"), "asset", "asset_class", "description")
    return [row | reports[row["asset"]] for row in listings if row["asset"] in reports]


def trend_score(t):
    return t.days.values()


def position_size(t):
    return [day for day in t.days.values() if is_finite(day["trend"])]


def parameter_grid(t):
    pending_counts = Counter(
        (fit["search_id"], fit["candidate_no"])
        for fit in evaluation.pending_search_fits(t)
    )
    for search_id in {row["search_id"] for row in t.rows("search_results")}:
        for candidate_no, candidate in enumerate(evaluation.GRID):
            n_finished = 8 - pending_counts[search_id, candidate_no]
            yield candidate | {
                "search_id": search_id,
                "candidate_no": candidate_no,
                "n_finished": n_finished,
            }
