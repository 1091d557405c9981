"""Input tables loaded as lists of rows, and cached intermediate results shared across queries."""

import datetime
import math
import re
from functools import cached_property
from pathlib import Path

import pyarrow.parquet as pq

from tests.brute_force import formulas as f
from tests.brute_force.formulas import NAN, column, group_rows, is_finite

FEATURES = ["nr_1", "nr_21", "nr_63", "nr_126", "nr_252"]
VARIANTS = ["same_day", "lagged"]


class Tables:
    def __init__(self, folder):
        self.folder = str(folder)

    def rows(self, table_name):
        return pq.read_table(Path(self.folder) / f"{table_name}.parquet").to_pylist()

    @cached_property
    def feed(self):
        return self.rows("daily_returns")

    @cached_property
    def calendar(self):
        """Mapping from each trading date to its index, in date order."""
        dates = sorted({row["trade_date"] for row in self.feed} - {None})
        return {date: index for index, date in enumerate(dates)}

    @cached_property
    def panel(self):
        return get_latest_records(self.feed)

    @cached_property
    def series(self):
        """Each asset's observations in date order, with all derived time series columns."""
        series = observations_by_asset(self.panel)
        for rows in series.values():
            returns = column(rows, "ret")
            ticks = [self.calendar[row["trade_date"]] for row in rows]
            trend = f.trend_columns(returns)
            sigma = f.ewm_stds(returns, 59 / 61, ticks)
            vol = f.ewm_stds(returns, 60 / 61) * math.sqrt(261)
            f.assign_columns(
                rows,
                tick=ticks,
                sigma=sigma,
                vol=vol,
                **trend,
                **f.normalized_returns(returns, ticks),
            )
            for variant, exposure in f.exposures(trend["position"], sigma).items():
                f.assign_columns(
                    rows,
                    **{f"exposure_{variant}": exposure, variant: exposure * returns},
                )
        return dict(series)

    @cached_property
    def days(self):
        """The rows of :attr:`series`, keyed by asset and date."""
        return {
            (row["asset"], row["trade_date"]): row
            for rows in self.series.values()
            for row in rows
        }

    @cached_property
    def features(self):
        """Each asset's complete feature rows in date order, with labels and train/test splits."""
        complete_rows = [
            row
            for row in self.days.values()
            if all(is_finite(row[name]) for name in FEATURES)
        ]
        dates = sorted({row["trade_date"] for row in complete_rows})
        training_dates = set(dates[: 9 * len(dates) // 10])
        return {
            asset: [
                row
                | {
                    "label": 1 if row["trend"] > 0 else -1,
                    "has_trend": is_finite(row["trend"]),
                    "row_no": row_no,
                    "asset_split": "train" if row_no < 9 * len(rows) // 10 else "test",
                    "pooled_split": (
                        "train" if row["trade_date"] in training_dates else "test"
                    ),
                }
                for row_no, row in enumerate(rows)
            ]
            for asset, rows in group_rows(
                complete_rows, "asset", order="trade_date"
            ).items()
        }

    @cached_property
    def classes(self):
        """Mapping from each asset class to its set of asset codes."""
        listings = [
            row for row in self.rows("asset_list") if row["asset_class"] is not None
        ]
        return {
            name: {row["asset"] for row in rows}
            for name, rows in group_rows(listings, "asset_class").items()
        }

    @cached_property
    def signals(self):
        rows = f.distinct(self.rows("split_signals"), "asset", "trade_date")
        return [
            row | {"signal_value": f.finite_or_nan(row["signal_value"])} for row in rows
        ]

    @cached_property
    def scored(self):
        rows = f.distinct(self.rows("holdout_scores"), "run_id", "asset", "trade_date")
        return [row for row in rows if is_finite(row["score"])]

    @cached_property
    def lines(self):
        """Data lines of the wide-format files, with their validation ``reason``, header and parsed fields."""
        validated = []
        for lines in group_rows(
            self.rows("panel_lines"), "file_id", order="line_no"
        ).values():
            header = next(
                (
                    line["line_text"].split(",")
                    for line in lines
                    if line["line_no"] == 0
                ),
                None,
            )
            seen_dates = set()
            for line in reversed(lines):
                if line["line_no"] != 0:
                    validated.append(
                        line
                        | _validate_line(
                            line["line_text"].split(","), header, seen_dates
                        )
                    )
        return validated

    @cached_property
    def cells(self):
        return [
            {
                "file_id": line["file_id"],
                "asset_ord": asset_ord,
                "trade_date": line["trade_date"],
            }
            | {"asset": asset, "ret": ret}
            for line in self.lines
            if line["reason"] in (None, "bad_cell")
            for asset_ord, (asset, ret) in enumerate(
                zip(line["assets"], line["values"])
            )
        ]

    @cached_property
    def file_days(self):
        """Cells grouped by file and date, in column order, with their accumulated trend scores."""
        cells = [dict(cell, sigma=NAN) for cell in self.cells]
        for rows in group_rows(
            cells, "file_id", "asset_ord", order="trade_date"
        ).values():
            ticks = [tick for tick, row in enumerate(rows) if is_finite(row["ret"])]
            valid_rows = [rows[tick] for tick in ticks]
            returns = column(valid_rows, "ret")
            f.assign_columns(
                valid_rows,
                sigma=f.ewm_stds(returns, 59 / 61, ticks),
                **f.trend_columns(returns),
            )
        lines = group_rows(cells, "file_id", "trade_date", order="asset_ord")
        for line in lines.values():
            scores = []
            for cell in line:
                scores += [cell.get(f"y_{short}", NAN) for short, _ in f.SPEEDS]
                scores.append(f.mean_of(scores))
                cell.update(trend=scores[-1], position=f.position(scores[-1]))
        return dict(lines)


def get_latest_records(feed):
    dated_rows = [row for row in feed if row["trade_date"] is not None]
    versions = group_rows(dated_rows, "asset", "trade_date", order="record_id").values()
    return [
        records[-1] | {"ret": f.finite_or_nan(records[-1]["ret"])}
        for records in versions
    ]


def observations_by_asset(panel):
    return group_rows(
        [dict(row) for row in panel if is_finite(row["ret"])],
        "asset",
        order="trade_date",
    )


def _validate_line(fields, header, seen_dates):
    if header is None:
        return {"reason": "no_header"}
    if len(fields) != len(header):
        return {"reason": "field_count"}
    date = parse_iso_date(fields[0])
    if date is None:
        return {"reason": "bad_date"}
    if date in seen_dates:
        return {"reason": "superseded"}
    seen_dates.add(date)
    cells = [field.strip(" ") for field in fields[1:]]
    values = [_parse_number(cell) for cell in cells]
    has_bad_cell = any(cell and math.isnan(value) for cell, value in zip(cells, values))
    return {
        "reason": "bad_cell" if has_bad_cell else None,
        "trade_date": date,
        "assets": header[1:],
        "values": values,
    }


def parse_iso_date(text):
    try:
        date = datetime.date.fromisoformat(text)
    except ValueError:
        return None
    return date if date.isoformat() == text else None


def _parse_number(text):
    try:
        return (
            f.finite_or_nan(float(text)) if re.fullmatch(r"[0-9+\-.eE]+", text) else NAN
        )
    except ValueError:
        return NAN
