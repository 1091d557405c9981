"""Tests for reading and writing CSV files on disk."""

import csv
import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import odd_tables
from tests.brute_force import Tables
from tests.brute_force import backtests as slow_backtests
from tests.brute_force import data as slow
from tests.brute_force import formulas as f
from tests.comparing import assert_same_rows, collect_rows
from tests.restarting import data_files, stopping_at
from trendspark import cli
from trendspark.jobs import files, maintenance, rule_study
from trendspark.sources import wide_csv
from trendspark.sources.batches import BatchStore
from trendspark.sources.quoted_csv import write_csv
from trendspark.sources.tables import ASSET_LIST, DAILY_RETURNS, SPLIT_SIGNALS


def write_files(folder, contents):
    folder.mkdir(exist_ok=True)
    for name, text in contents.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_read_lines_numbers_lines_across_file_splits(spark, tmp_path, spark_settings):
    lines = [f"line {line_no}" if line_no % 50 else "" for line_no in range(2000)]
    folder = write_files(
        tmp_path, {"big one.csv": "\n".join(lines), "small.csv": "a\r\nb\r\n"}
    )
    expected = [("big one.csv", line_no, text) for line_no, text in enumerate(lines)]
    with spark_settings({"spark.sql.files.maxPartitionBytes": "3000"}):
        actual = sorted(map(tuple, wide_csv.read_lines(spark, folder).collect()))
    assert actual == expected + [("small.csv", 0, "a"), ("small.csv", 1, "b")]


def test_load_panel_folder_loads_each_file_exactly_once(spark, tmp_path):
    output = str(tmp_path / "out")
    # The last line is intentionally malformed.
    folder = write_files(tmp_path / "in", {"a.csv": "Date,X\n2024-01-02,0.5\noops\n"})
    files.load_panel_folder(spark, folder, output)
    initial_files = data_files(output)

    write_files(tmp_path / "in", {"b.csv": "Date,X,Y\n2024-01-02,,1\n"})
    with stopping_at(BatchStore, "commit", 1):
        files.load_panel_folder(spark, folder, output)
    files.load_panel_folder(spark, folder, output)
    final_files = data_files(output, "*/batch=*")
    panel = files.load_panel_folder(spark, folder, output)

    day = datetime.date(2024, 1, 2)
    expected = [
        ("a.csv", 0, day, "X", 0.5),
        ("b.csv", 0, day, "X", None),
        ("b.csv", 1, day, "Y", 1.0),
    ]
    assert sorted(map(tuple, panel.collect())) == expected
    assert initial_files < final_files == data_files(output, "*/batch=*")
    assert BatchStore(spark, output).read(files.REJECTED_LINES).collect() == [
        ("a.csv", 2, "field_count", "oops")
    ]


def test_reports_file_modified_after_load(spark, tmp_path):
    folder = write_files(
        tmp_path / "in",
        {name: "Date,X\n2024-01-02,0.5\n" for name in ("a.csv", "b.csv")},
    )
    files.load_panel_folder(spark, folder, str(tmp_path / "out"))
    write_files(tmp_path / "in", {"b.csv": "Date,X\n2024-01-02,0.7\n"})
    with pytest.warns(UserWarning, match="1 finished file"):
        panel = files.load_panel_folder(spark, folder, str(tmp_path / "out"))
    assert [row["ret"] for row in panel.collect()] == [0.5, 0.5]
    assert spark.read.parquet(f"{tmp_path}/out/changed_files").collect() == [("b.csv",)]


def test_backtest_folder_skips_completed_files_on_restart(spark, odd, tmp_path):
    by_file = f.group_rows(odd.rows("panel_lines"), "file_id", order="line_no")
    contents = {
        f"{n}.csv": [row["line_text"] for row in rows]
        for n, rows in by_file.items()
        if not rows[0]["line_no"]
    }
    folder = write_files(
        tmp_path / "in",
        {name: "\n".join(lines) + "\n" for name, lines in contents.items()},
    )
    line_rows = [
        (int(row["file_id"][:-4]), *row[1:])
        for row in wide_csv.read_lines(spark, folder).collect()
    ]
    tables = Tables(
        odd_tables.write_folder(tmp_path / "tables", {"panel_lines": line_rows})
    )
    output = f"{tmp_path}/out"

    def with_file_names(rows):
        return [row | {"file_id": f"{row['file_id']}.csv"} for row in rows]

    with stopping_at(BatchStore, "commit", 2):
        files.backtest_folder(spark, folder, output)
    committed_files = data_files(output, "*/batch=0")
    report = files.backtest_folder(spark, folder, output)
    assert_same_rows(
        report, with_file_names(slow_backtests.file_backtest(tables)), "file_id"
    )
    assert committed_files <= data_files(output)
    portfolios_df = BatchStore(spark, output).read(files.FILE_PORTFOLIOS)
    assert_same_rows(
        portfolios_df,
        with_file_names(slow_backtests.file_portfolios(tables)),
        "file_id trade_date",
    )
    errors_df = files.validate_folder(spark, folder, f"{tmp_path}/checked")
    assert_same_rows(
        errors_df, with_file_names(slow.validate_panel_files(tables)), "file_id line_no"
    )


def test_backfill_prefers_last_file_in_name_order(spark, tmp_path):
    day1 = datetime.date(2024, 1, 2)
    day2 = datetime.date(2024, 1, 3)
    feed_path = odd_tables.write_table(
        tmp_path / "feed", "daily_returns", [(1, "X", day1, 0.1, None)]
    )
    maintenance.merge_delivery(spark, feed_path, f"{tmp_path}/out", 0)
    contents = {
        "9.csv": "Date,X\n2024-01-02,0.9\n2024-01-03,0.8\n",
        "10.csv": "Date,X\n2024-01-03,0.2\n",
    }
    differences = maintenance.backfill_panel(
        spark, write_files(tmp_path / "in", contents), f"{tmp_path}/out"
    )
    assert sorted(differences.collect()) == [
        ("X", day1, "conflict", 0.9, 0.1),
        ("X", day2, "inserted", 0.8, None),
    ]


def test_exported_sheets_round_trip_exactly(spark, odd, tmp_path):
    feed = [row for row in odd.feed if "," not in row["asset"]]
    padded_row = {
        "record_id": -9,
        "asset": " #a\\b\t ",
        "trade_date": odd_tables.DATES[0],
        "ret": -1.5e-300,
    }
    returns_path = odd_tables.write_table(
        tmp_path / "feed", "daily_returns", [*feed, padded_row]
    )
    files.export_sheets(spark, returns_path, str(tmp_path), width=3)
    files.export_sheets(spark, returns_path, str(tmp_path), width=10)

    sheets = sorted(data_files(tmp_path, "sheets/*"))
    assert [sheet.parent.name for sheet in sheets] == ["sheet=0", "sheet=1", "sheet=2"]
    for sheet in sheets:
        header, *lines = sheet.read_text().splitlines()
        assert (
            sheet.suffix == ".csv"
            and header.startswith("Date,")
            and lines == sorted(lines)
        )
    imported_df = files.import_returns(
        spark, str(tmp_path / "sheets"), str(tmp_path / "imported")
    )
    expected = [
        padded_row,
        *(day for day in odd.days.values() if "," not in day["asset"]),
    ]
    assert_same_rows(
        imported_df.select("asset", "trade_date", "ret"),
        expected,
        "asset trade_date",
        0,
        0,
    )


def test_asset_special_characters_round_trip_through_csv(spark, odd, tmp_path):
    # Synthetic random strings built from characters that need special handling in CSV.
    rng = np.random.default_rng(6)
    chars = ["a", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "é", "😀", "﻿", "\0"]
    texts = [
        "".join(chars[i] for i in rng.integers(len(chars), size=n % 5))
        for n in range(6000)
    ]
    listings = odd.rows("asset_list") + list(zip(texts[0::3], texts[1::3], texts[2::3]))
    tables = Tables(
        odd_tables.write_folder(tmp_path / "tables", {"asset_list": listings})
    )

    write_csv(
        ASSET_LIST.load(spark, tables.folder).repartition(3), str(tmp_path / "csv")
    )
    assets_df = files.load_assets(
        spark, str(tmp_path / "csv"), str(tmp_path / "out"), line_ending="\n"
    )

    assert_same_rows(
        assets_df, slow.read_assets(tables), "asset asset_class description"
    )
    n_rejected = spark.read.parquet(str(tmp_path / "out" / "quarantine")).count()
    assert assets_df.agg(F.sum("copies")).first()[0] + n_rejected == len(listings)


def test_load_assets_accepts_alternate_headers_and_crlf(spark, tmp_path):
    folder = write_files(
        tmp_path / "in", {"list.csv": "Code,CLASS,NAME\r\nX1,rates,Ten  Year \r\n"}
    )
    assets_df = files.load_assets(spark, folder, str(tmp_path / "out"))
    assert assets_df.collect() == [("X1", "rates", "Ten  Year ", 1, 1)]


def test_asset_summary_is_sorted_and_overwritten(spark, odd, tmp_path):
    paths = DAILY_RETURNS.path(odd.folder), ASSET_LIST.path(odd.folder), str(tmp_path)
    rule_study.write_asset_summary(spark, *paths)
    summary = rule_study.write_asset_summary(spark, *paths)
    csv_rows = []
    for part_file in sorted(data_files(tmp_path)):
        with part_file.open(newline="") as csv_file:
            csv_rows += csv.DictReader(csv_file)
    columns = ["row_no", "description", "start_date"]
    expected = [
        [str(row[name] or "") for name in columns]
        for row in collect_rows(summary.orderBy("row_no"))
    ]
    assert [[row[name] for name in columns] for row in csv_rows] == expected


def test_cli_runs_end_to_end_from_wide_csv_to_backtest(spark, tmp_path, capsys):
    returns = odd_tables.generate_trending_returns(np.random.default_rng(8), 330)
    text = "Date,X\n" + "".join(
        f"{day},{ret}\n" for day, ret in zip(odd_tables.DATES, returns)
    )
    folder = write_files(tmp_path / "in", {"x.csv": text})
    feed_path = f"{tmp_path}/daily_returns"

    cli.main(["import-returns", "--folder", folder, "--output", str(tmp_path)])
    cli.main(
        [
            "import-signals",
            "--folder",
            folder,
            "--split",
            "test",
            "--output",
            str(tmp_path),
        ]
    )
    cli.main(
        ["stream-volatility", "--source", feed_path, "--output", f"{tmp_path}/live"]
    )
    assert "|  330|" in capsys.readouterr().out
    assert SPLIT_SIGNALS.read(spark, f"{tmp_path}/split_signals").count() == 330

    options = ["--variant", "same_day", "--target-volatility", "none"]
    cli.main(
        ["backtest", "--returns", feed_path, "--output", f"{tmp_path}/run", *options]
    )
    assert spark.read.parquet(f"{tmp_path}/run/report").first()[:3] == (
        "same_day",
        330,
        17,
    )
    assert (
        spark.read.parquet(f"{tmp_path}/run/signals")
        .filter("exposure_same_day = position")
        .count()
        == 17
    )


def test_cli_reports_schema_mismatch(spark, odd, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            [
                "signals",
                "--returns",
                ASSET_LIST.path(odd.folder),
                "--output",
                str(tmp_path),
            ]
        )
    assert "is not a daily_returns table" in capsys.readouterr().err
