"""Tests for incremental panel loads from a folder: change detection, row replacement and run reports."""

import os
from pathlib import Path

from tests import odd_tables
from tests.brute_force import Tables
from tests.brute_force import formulas as f
from tests.comparing import assert_same_rows
from tests.restarting import data_files, stopping_at
from tests.test_files import write_files
from trendspark.jobs import files
from trendspark.jobs.growing_folder import FolderPanel, refresh_panel
from trendspark.sources.batches import BatchStore

# Some lines and cells in these files are intentionally malformed.
FILE_CONTENTS = {
    "0.csv": "Date,X,Y\n2024-01-02,0.5,\n2024-01-03,NaN,1\noops\n2024-01-02,0.6,\n",
    "1 [a]{b,c}*+%20.csv": "Date,X\n2023-05-05,0.1\n2023-02-30,0.2\n",
    "2.csv": "\n2024-01-02,0.5\n",
    "3.csv": "Date,X\n",
    **{f"{n}.csv": f"Date,Z\n2024-02-0{n},0.{n}\n" for n in range(4, 9)},
}


def reference_load(contents, folder):
    """Return the expected cells, rejected lines and per-file stats. A blank first line counts as a missing header."""
    names = list(contents)
    lines = [
        (n, *line)
        for n, text in enumerate(contents.values())
        for line in enumerate(text.splitlines())
    ]
    lines = [(n, line_no, text) for n, line_no, text in lines if line_no or text]
    tables = Tables(odd_tables.write_folder(folder / "slow", {"panel_lines": lines}))
    rejected = [
        line for line in tables.lines if line["reason"] not in (None, "bad_cell")
    ]
    outputs = [
        [row | {"file_id": names[row["file_id"]]} for row in rows]
        for rows in (tables.cells, rejected)
    ]
    return *outputs, {
        name: compute_file_stats(
            *(f.group_rows(rows, "file_id")[name] for rows in outputs)
        )
        for name in names
    }


def compute_file_stats(cells, rejected):
    dates = [cell["trade_date"] for cell in cells]
    counts = {
        "n_rows": len(cells),
        "n_missing": sum(not f.is_finite(cell["ret"]) for cell in cells),
    }
    date_range = {
        "first_date": min(dates, default=None),
        "last_date": max(dates, default=None),
    }
    return counts | date_range | {"n_rejected": len(rejected)}


def assert_store_matches(store, report, contents, outcomes, folder):
    cells, rejected, by_file = reference_load(contents, folder)
    assert_same_rows(store.panel(), cells, "file_id asset_ord trade_date")
    assert_same_rows(store.quarantine(), rejected, "file_id line_no")
    expected = [
        stats | {"file_id": name, "outcome": outcomes.get(name, "unchanged")}
        for name, stats in by_file.items()
    ]
    assert_same_rows(report.drop("run_no"), expected, "file_id")


def corrupt_preserving_metadata(path):
    """Corrupt a file while preserving its size and timestamps, so the change is only detectable by reading it."""
    original_stat = path.stat()
    path.write_bytes(b"?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_refresh_reads_only_new_and_changed_files_and_replaces_their_rows(
    spark, tmp_path
):
    folder = write_files(tmp_path / "in", FILE_CONTENTS)
    store = FolderPanel(spark, f"{tmp_path}/out")
    assert_store_matches(
        store,
        store.refresh(folder, 1),
        FILE_CONTENTS,
        dict.fromkeys(FILE_CONTENTS, "new"),
        tmp_path,
    )

    updates = {
        "0.csv": "Date,X\n2024-01-04,2\nlate\n",
        "4.csv": FILE_CONTENTS["4.csv"] + "2024-03-01,\n",
        "9.csv": "Date\n",
    }
    outcomes = {
        "0.csv": "changed",
        "4.csv": "changed",
        "5.csv": "changed",
        "9.csv": "new",
    }
    updates |= {
        "5.csv": FILE_CONTENTS["5.csv"].replace("0.5", "0.9"),
        "6.csv": FILE_CONTENTS["6.csv"],
    }
    for name in FILE_CONTENTS.keys() - updates.keys():
        corrupt_preserving_metadata(Path(folder, name))
    write_files(tmp_path / "in", updates)
    assert_store_matches(
        store, store.refresh(folder, 1), FILE_CONTENTS | updates, outcomes, tmp_path
    )

    loads = [
        compute_file_stats(*reference_load(contents, tmp_path)[:2])
        for contents in (FILE_CONTENTS, updates)
    ]
    assert_same_rows(
        store.loads(),
        [stats | {"load": n, "run_no": n + 1} for n, stats in enumerate(loads)],
        "load",
    )
    files_before = data_files(tmp_path / "out" / "tables")
    assert_store_matches(
        store, store.refresh(folder), FILE_CONTENTS | updates, {}, tmp_path
    )
    assert data_files(tmp_path / "out" / "tables") == files_before


def test_interrupted_refresh_resumes_on_next_run(spark, tmp_path):
    job_args = spark, write_files(tmp_path / "in", FILE_CONTENTS), f"{tmp_path}/out"
    with stopping_at(BatchStore, "commit", 2):
        refresh_panel(*job_args)
    committed_files = data_files(tmp_path, "out/tables/*/batch=0")
    report = refresh_panel(*job_args)
    assert committed_files <= data_files(tmp_path) and report.first()["run_no"] == 1
    assert_store_matches(
        FolderPanel(spark, f"{tmp_path}/out"),
        report,
        FILE_CONTENTS,
        dict.fromkeys(FILE_CONTENTS, "new"),
        tmp_path,
    )


def test_panel_handles_empty_folder_and_skips_superseded_batches(spark, tmp_path):
    folder = write_files(tmp_path / "in", {})
    store = FolderPanel(spark, f"{tmp_path}/out")
    assert store.refresh(folder).collect() == store.panel().collect() == []
    for n_days in (1, 2):
        write_files(
            tmp_path / "in",
            {
                "a.csv": "Date,X\n"
                + "".join(f"2024-01-1{day},1\n" for day in range(n_days))
            },
        )
        store.refresh(folder)
    assert store.panel().count() == 2 and not any(
        "batch=1" in name for name in store.panel().inputFiles()
    )


def test_load_panel_folder_does_not_reread_processed_files(spark, tmp_path, recwarn):
    job_args = (
        spark,
        write_files(tmp_path / "in", {"a.csv": FILE_CONTENTS["4.csv"]}),
        f"{tmp_path}/out",
    )
    files.load_panel_folder(*job_args)
    corrupt_preserving_metadata(tmp_path / "in" / "a.csv")
    write_files(tmp_path / "in", {"b.csv": FILE_CONTENTS["5.csv"]})
    assert sorted(
        row["ret"] for row in files.load_panel_folder(*job_args).collect()
    ) == [0.4, 0.5]
    assert not any("changed" in str(warning.message) for warning in recwarn)
