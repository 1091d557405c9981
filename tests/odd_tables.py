"""Small input tables covering edge cases. All asset codes, prices and malformed lines are synthetic."""

import datetime
import math
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf
DOUBLES = pa.list_(pa.float64())

SCHEMAS = {
    "daily_returns": {
        "record_id": pa.int64(),
        "asset": pa.string(),
        "trade_date": pa.date32(),
        "ret": pa.float64(),
        "received_at": pa.timestamp("us"),
    },
    "asset_list": dict.fromkeys(["asset", "asset_class", "description"], pa.string()),
    "panel_lines": {
        "file_id": pa.int64(),
        "line_no": pa.int32(),
        "line_text": pa.string(),
    },
    "split_signals": {
        "asset": pa.string(),
        "trade_date": pa.date32(),
        "split": pa.string(),
        "signal_value": pa.float64(),
    },
    "holdout_scores": {
        "run_id": pa.int64(),
        "asset": pa.string(),
        "trade_date": pa.date32(),
        "label": pa.int32(),
        "score": pa.float64(),
    },
    "search_results": {"search_id": pa.int64(), "penalty": pa.string()}
    | dict.fromkeys(["alpha", "l1_ratio"], pa.float64())
    | {"fold": pa.int32(), "accuracy": pa.float64(), "auc": pa.float64()},
    "logistic_models": {"model_id": pa.int64(), "asset": pa.string()}
    | dict.fromkeys(["means", "scales", "coefs"], DOUBLES)
    | {"intercept": pa.float64()},
    "lstm_classifiers": {
        "model_id": pa.int64(),
        "asset": pa.string(),
        "units": pa.int32(),
    }
    | dict.fromkeys(["kernel", "recurrent", "bias", "out_weights"], DOUBLES)
    | {"out_bias": pa.float64()},
    "forecaster_layers": {"layer_no": pa.int64(), "units": pa.int32()}
    | dict.fromkeys(["kernel", "recurrent", "bias"], DOUBLES),
}
SCHEMAS["linked_signals"] = SCHEMAS["split_signals"]

# Trading calendar: weekdays with one month missing, plus Saturday sessions before and after a month's last weekday.
_DAYS = [datetime.date(2021, 6, 1) + datetime.timedelta(n) for n in range(1310)]
DATES = [
    day
    for day in _DAYS
    if (day.weekday() < 5 or str(day) in ("2024-08-24", "2024-08-31"))
    and not str(day).startswith("2023-11")
]


def build():
    random = np.random.default_rng(7)
    generators = [
        _generate_feed,
        _generate_listings,
        _generate_panel_lines,
        _signals,
        _generate_scores,
        _generate_search_results,
        _generate_logistic_models,
        _generate_lstm_models,
        _generate_forecaster_layers,
    ]
    return {name: list(generate(random)) for name, generate in zip(SCHEMAS, generators)}


def write_table(path, table_name, rows):
    """Write rows (tuples or dicts) to Parquet using the schema of the named input table."""
    records = [
        row if isinstance(row, dict) else dict(zip(SCHEMAS[table_name], row))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name])), path)
    return str(path)


def write_folder(folder, tables):
    for name in SCHEMAS:
        rows = tables.get(name, [])
        shuffled = [rows[i] for i in np.random.default_rng(0).permutation(len(rows))]
        write_table(folder / f"{name}.parquet", name, shuffled)
    return str(folder)


def generate_trending_returns(random, n_days):
    """Generate daily returns whose drift changes sign every few months."""
    drift = 0.003 * np.sin(np.arange(n_days) / 22 + random.uniform(0, 6))
    return (drift + random.normal(0, 0.01, n_days)).tolist()


def _histories(random):
    def make_series(start, n_days, overrides=()):
        returns = generate_trending_returns(random, n_days)
        for index, value in dict(overrides).items():
            returns[index] = value
        return list(zip(DATES[start:], returns))

    total_days = len(DATES)
    gap_series = make_series(0, total_days, {3: None, 400: NAN, 401: INF, 402: -INF})
    return {
        "LONG1": make_series(0, total_days, {500: 0.004, 501: 0.004}),
        "long1": make_series(20, total_days - 20),
        "GAPPY": gap_series[:450] + gap_series[600:],
        "QUIET": make_series(0, total_days, dict.fromkeys(range(380, 480), 0.0)),
        "RUIN": make_series(300, 450, {350: -1.0}),
        "NEGATIVE": make_series(total_days - 480, 480, {340: -1.5}),
        "RISING": list(zip(DATES, 0.005 + random.normal(0, 0.001, 400))),
        "FALLING": list(zip(DATES, -0.005 + random.normal(0, 0.001, 400))),
        "FLAT": [(day, 0.0) for day in DATES[-330:]],
        "STILL": [(day, 0.001) for day in DATES[-330:]],
        **{
            f"DAYS{n_days}": make_series(total_days - n_days, n_days)
            for n_days in (1, 2, 3, 4, 5, 252, 254, 313, 314)
        },
        "NULLS": list(zip(DATES, [None, NAN, INF])),
        "UNDATED": [(None, 0.01), (None, None)],
        "": make_series(10, 5),
        'A,"B': make_series(10, 30),
        "Øst指": make_series(700, 40)[::13],
        "😀": make_series(5, 3),
    }


def _generate_feed(random):
    def get_received_at(day, delay_days=0):
        return datetime.datetime.combine(
            day or DATES[9], datetime.time(23, 30)
        ) + datetime.timedelta(delay_days)

    late_received_at = get_received_at(DATES[-1], 20)
    records = []
    for asset, history in _histories(random).items():
        for day, ret in history:
            if random.random() < 0.03:
                records.append(
                    (
                        asset,
                        day,
                        0.5,
                        get_received_at(day, int(random.choice([0, 400]))),
                    )
                )
            # All records for one date arrive last, so that date is added to the trading calendar late.
            records.append(
                (
                    asset,
                    day,
                    ret,
                    late_received_at if day == DATES[550] else get_received_at(day),
                )
            )
    for asset, day in (("GONE", DATES[5]), ("GONE", DATES[6]), ("long1", DATES[19])):
        records += [
            (asset, day, 0.01, get_received_at(day)),
            (asset, day, None, late_received_at),
        ]
    records.append(("LONG1", None, 0.02, get_received_at(DATES[3])))
    rows = [(index - 5, *record) for index, record in enumerate(records)]
    return rows + rows[::50]


def _generate_listings(_):
    return [
        ("LONG1", "currency", "Long   Dec26"),
        ("LONG1", "currency", "Long   Dec26"),
        ("LONG1", "rates", ' a, "b" \\ c\\"\nsecond line\r\nthird\r '),
        ("long1", "Currency", "long"),
        ("GAPPY", "commodity", None),
        ("QUIET", None, "Øst 指数 " * 900),
        ("RUIN", "commodity", ""),
        ("NEGATIVE", "commodity", "#NULL"),
        ("FLAT", "", "\\"),
        ("DAYS1", "rates", "null"),
        ("DAYS2", "rates", '"'),
        ("DAYS3", "rates", "\tTab\t"),
        ("DAYS4", "rates", "euro"),
        ("DAYS5", "rates", "Euro"),
        ("STILL ", "rates", "Mistyped"),
        (" still", "rates", "Mistyped"),
        ("øst指", "rates", "Only ASCII letters are folded"),
        ("NULLS", "equity_index", "No returns"),
        ("", "currency", "Empty code"),
        (None, "currency", "No code"),
        (None, None, None),
    ]


def _generate_panel_lines(random):
    columns = [generate_trending_returns(random, 400) for _ in range(4)]
    columns[0][:30] = columns[1][340:370] = [""] * 30
    columns[2] = [""] * 400
    long_file = ["Date,LONG1,NEW1,EMPTY,NEW1"] + [
        ",".join(map(str, line)) for line in zip(DATES, *columns)
    ]
    malformed_file = [
        "Date,GAPPY, pad ",
        f"{DATES[3]},5,-.5",
        f"{DATES[4]}, 1E-3 ,+2.",
        f"{DATES[5]},NaN,inf",
        f"{DATES[6]},0.4%,0.01d",
        f"{DATES[7]},1e999,٣",
        f"{DATES[8]},\t1,1\n",
        f"{DATES[9]},.,0x1p3",
        f"{DATES[10]},  ,",
        f"{DATES[11]},1,1",
        f"{DATES[11]},2,#N/A",
        f"{DATES[11]},3",
        f"{DATES[12]},1,2,3",
        "",
        "Date,GAPPY, pad ",
        *(
            f"{date},1,1"
            for date in (
                "2021-02-30",
                "2021-6-01",
                " 2021-06-01",
                "01-06-2021",
                "",
                "0000-01-01",
            )
        ),
        "2021-06-01T00:00,1,1",
        "1500-02-28,1,1",
    ]
    files = {
        1: long_file,
        2: malformed_file,
        3: ["Date", str(DATES[0])],
        4: ["Date,NEW1", f"{DATES[0]},0.25"],
    }
    yield from (
        (file_id, line_no, text)
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines)
    )
    yield from [
        (5, 1, f"{DATES[0]},0.1"),
        (5, 7, "no header either"),
        (6, 0, "Date,ALONE"),
    ]


def _signals(random):
    dates_by_asset = {
        "LONG1": DATES[-420:],
        "GAPPY": DATES[-380:-150],
        "ELSEWHERE": DATES[-70:],
        "FLAT": DATES[-63:],
    }
    for asset, dates in (dates_by_asset | {"SPARSE": DATES[-400::70]}).items():
        values = np.sin(np.arange(len(dates)) / 15 + random.uniform(0, 6)).tolist()
        if asset != "FLAT":
            values[0], values[2], values[-1] = None, NAN, INF
        rows = [
            (asset, day, "test" if day.year == 2024 else "train", x)
            for day, x in zip(dates, values)
        ]
        yield from rows + rows[::9]


def _generate_scores(random):
    def make_score_rows(run_id, asset, dates, scores=None, labels=None):
        labels = labels or random.choice([-1, 1], len(dates)).tolist()
        scores = scores or np.round(
            0.5 + 0.1 * np.array(labels) + random.uniform(-0.4, 0.4, len(dates)), 2
        )
        return [(run_id, asset, *row) for row in zip(dates, labels, scores)]

    rows = [
        *make_score_rows(1, "LONG1", DATES),
        *make_score_rows(1, "GAPPY", DATES[380:700]),
        *make_score_rows(1, "ELSEWHERE", DATES[:20]),
        *make_score_rows(
            2,
            "FLAT",
            DATES[-9:],
            [0.0, 0.5, 1.0, NAN, None, 0.7, 0.2, -0.0],
            [1, 1, -1, 1, 1, None, 0, -1],
        ),
        *make_score_rows(3, "LONG1", DATES[-1:]),
        *make_score_rows(4, "LONG1", DATES[-4:], labels=[1, 1, 1, 1]),
        *make_score_rows(5, "long1", DATES[-4:], [0.3] * 4, [1, -1, 1, -1]),
        *make_score_rows(6, "long1", DATES[-2:], [None, NAN]),
    ]
    return rows + rows[::7]


def _generate_search_results(random):
    grid = product(
        [0.0011, 0.0012, 0.0013],
        [0.0, 0.2, 0.4, 0.6, 0.8, 1.0],
        ["l1", "l2", "elasticnet"],
        range(8),
    )
    rows = []
    for alpha, l1_ratio, penalty, fold in grid:
        accuracy = random.choice(
            [0.6, 0.7, 0.8, NAN, None], p=[0.3, 0.3, 0.36, 0.02, 0.02]
        )
        rows.append((1, penalty, alpha, l1_ratio, fold, 0.1 * (1 + fold), None))
        if random.random() < 0.97:
            rows.append(
                (2, penalty, alpha, l1_ratio, fold, accuracy, random.choice([0.5, INF]))
            )
    rows += [
        (3, penalty, 0.5, 0.3, fold, 0.9, 0.9)
        for penalty in ("ridge", "l2", "Lasso")
        for fold in range(9)
    ]
    rows += [
        (4, penalty, 0.5, 0.3, fold, 0.9, 0.9)
        for penalty in ("ridge", "Lasso")
        for fold in range(8)
    ]
    return rows + [(5, "l1", 0.0011, 0.0, 0, None, None)] + rows[::11]


def _generate_logistic_models(random):
    def make_model(asset, **overrides):
        params = {
            "means": random.normal(0, 1, 5),
            "scales": random.uniform(1, 2, 5),
            "coefs": random.normal(0, 1, 5),
        }
        return (
            {"asset": asset, "intercept": 0.1}
            | {name: list(x) for name, x in params.items()}
            | overrides
        )

    zero_weights = {"coefs": [0.0, -0.0, 0.0, 0.0, 0.0], "intercept": 0.0}
    models = [
        *(
            make_model(asset)
            for asset in ("LONG1", "LONG1", "long1", "DAYS252", "FLAT", "ELSEWHERE")
        ),
        make_model("LONG1", **zero_weights),
        make_model("LONG1", **zero_weights),
        make_model("LONG1", coefs=[1e6, 0.0, 1e-300, 0.0, -1e6]),
        make_model("LONG1", coefs=None),
        make_model("LONG1", coefs=[1.0] * 4),
        make_model("LONG1", coefs=[1.0, None, 1.0, 1.0, 1.0]),
        make_model("LONG1", means=[NAN] * 5),
        make_model("LONG1", scales=[1.0, 0.0, 1.0, 1.0, 1.0]),
        make_model("LONG1", intercept=None),
    ]
    return [model | {"model_id": model_id} for model_id, model in enumerate(models)]


def _generate_weights(random, **sizes):
    return {name: random.normal(0, 0.5, size).tolist() for name, size in sizes.items()}


def _generate_lstm_models(random):
    def make_model(asset, n_units, **overrides):
        weights = _generate_weights(
            random,
            kernel=20 * n_units,
            recurrent=4 * n_units * n_units,
            bias=4 * n_units,
            out_weights=n_units,
        )
        return {"asset": asset, "units": n_units, "out_bias": 0.1} | weights | overrides

    models = [
        *(
            make_model(asset, units)
            for asset in ("LONG1", "GAPPY", "DAYS254", "FLAT")
            for units in (1, 1, 3)
        ),
        make_model("LONG1", 0),
        make_model("LONG1", 1, units=2**31 - 1),
        make_model("LONG1", 2, kernel=None),
        make_model("LONG1", 2, bias=[0.0] * 7),
        make_model("LONG1", 1, out_weights=[NAN]),
        make_model("LONG1", 1, out_bias=None),
    ]
    return [model | {"model_id": model_id} for model_id, model in enumerate(models)]


def _generate_forecaster_layers(random):
    for layer_no, (input_dim, units) in enumerate([(1, 3), (3, 4), (4, 2), (2, 5)]):
        weights = _generate_weights(
            random,
            kernel=4 * input_dim * units,
            recurrent=4 * units * units,
            bias=4 * units,
        )
        yield {"layer_no": layer_no, "units": units} | weights
    yield {"layer_no": 4, "units": 1} | _generate_weights(
        random, kernel=5, recurrent=0, bias=1
    )
