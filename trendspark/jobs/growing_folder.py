"""Incrementally load a long-format panel from a folder of wide CSV files that are added, appended to or corrected.

Each run compares the folder listing with the size and modification time recorded for each file and reads only the
files that differ. These are processed in batches called *loads*, each of which atomically commits its rows, rejected
lines and file metadata. Storage is append-only: a file's metadata points to the load that holds its current rows.
"""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendspark.jobs.running import (
    DEFAULT_NUM_COMMITS,
    write_and_commit_batches,
    write_tables,
)
from trendspark.operators.panel import panel_summary_aggregates
from trendspark.operators.partitioning import hash_bucket, salted_join
from trendspark.operators.reshape import literal_table
from trendspark.sources import wide_csv
from trendspark.sources.batches import BatchStore, BatchTable
from trendspark.sources.filesystem import join_path, qualify_path
from trendspark.sources.outputs import ensure_settings_unchanged
from trendspark.sources.scratch import materialize

STATS_COLUMNS = ["n_rows", "n_missing", "n_rejected", "first_date", "last_date"]
_STATS_SCHEMA = "n_rows bigint, n_missing bigint, n_rejected bigint, first_date date, last_date date"

PANEL = BatchTable("panel")
QUARANTINE = BatchTable("quarantine")
LOADS = BatchTable("loads", schema=f"load bigint, run_no int, {_STATS_SCHEMA}")
FILES = BatchTable(
    "files",
    keys=("file_id",),
    schema="file_id string, n_bytes bigint, modified timestamp, digest bigint, load bigint, replaces bigint, "
    f"run_no int, outcome string, {_STATS_SCHEMA}",
)
REPORTS = BatchTable("reports")

_FILE_VERSIONS = BatchTable(FILES.name, schema=FILES.schema)


class FolderPanel:
    """The panel stored under ``root``, along with its quarantine table, load statistics and run reports."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        self._store, self._runs = (
            BatchStore(spark, join_path(root, name)) for name in ("tables", "runs")
        )

    def refresh(self, folder: str, commits: int = DEFAULT_NUM_COMMITS) -> DataFrame:
        """Load new and changed files in up to ``commits`` batches and return this run's rows of :meth:`reports`."""
        ensure_settings_unchanged(
            self._spark, self._root, qualify_path(self._spark, folder)
        )
        run_no = max(self._runs.next_batch(), 1)
        has_commits = self._store.next_batch() > 0
        listing = materialize(wide_csv.list_files(self._spark, folder), "listing")
        known_files = self._files().select("file_id", F.struct("*").alias("known"))
        is_unchanged = (F.col("n_bytes") == F.col("known.n_bytes")) & (
            F.col("modified") == F.col("known.modified")
        )
        pending = listing.join(known_files, "file_id", "left").filter(
            ~is_unchanged.eqNullSafe(True)
        )
        pending = materialize(
            pending.withColumn("share", hash_bucket(["file_id"], commits)), "due-files"
        )

        # The first run creates empty tables even if there are no files.
        shards = sorted(
            shard for (shard,) in pending.select("share").distinct().collect()
        ) or [0] * (not has_commits)
        writers = [
            partial(self._load, folder, pending.filter(F.col("share") == shard), run_no)
            for shard in shards
        ]
        write_and_commit_batches(self._store, writers)

        outcome = (
            F.when(F.col("run_no") == run_no, F.col("outcome"))
            .otherwise("unchanged")
            .alias("outcome")
        )
        listed_files = self._files().join(listing, "file_id", "left_semi")
        report = listed_files.select(
            F.lit(run_no).alias("run_no"), "file_id", outcome, *STATS_COLUMNS
        )
        report = self._runs.write(REPORTS, run_no, report)
        self._runs.commit(run_no)
        return report

    def panel(self) -> DataFrame:
        """Return the rows from each file's latest load, including files since removed from the folder."""
        return self._current(PANEL, "trade_date")

    def quarantine(self) -> DataFrame:
        """Return the rejected lines from each file's latest load, with their rejection reasons."""
        return self._current(QUARANTINE, "line_no")

    def loads(self) -> DataFrame:
        """Return the ``STATS_COLUMNS`` of each ``load``, collected as observed metrics during the write."""
        return self._store.read(LOADS)

    def reports(self) -> DataFrame:
        """Return the ``outcome`` (new, changed or unchanged) and ``STATS_COLUMNS`` of every file listed in each run."""
        return self._runs.read(REPORTS)

    def _files(self) -> DataFrame:
        return (
            self._store.read(FILES)
            if self._store.next_batch()
            else literal_table(self._spark, [], FILES.schema)
        )

    def _current(self, table: BatchTable, salt_column: str) -> DataFrame:
        """Read each file's current rows. Fully superseded loads are never listed, so they add no read cost."""
        active_loads = [
            load_id for (load_id,) in self._files().select("load").distinct().collect()
        ] or [0]
        versions = self._store.read(_FILE_VERSIONS, since=min(active_loads))
        superseded = versions.select("file_id", F.col("replaces").alias("load")).filter(
            F.col("load").isin(active_loads)
        )
        df = self._store.read_batches(table, active_loads)
        return salted_join(
            df, superseded, superseded.columns, [salt_column], "left_anti"
        ).drop("load")

    def _load(self, folder: str, files: DataFrame, run_no: int, load_id: int) -> None:
        # Materialize the lines so the three tables stay consistent even if a file is appended to during the load.
        lines = materialize(
            wide_csv.read_lines(self._spark, folder, only=files), "lines"
        )
        csv_lines = lines.filter("line_no > 0 OR line_text != ''")
        load_id_col = F.lit(load_id).cast("bigint")
        panel_metrics = Observation()
        reject_metrics = Observation()
        tables = {
            PANEL: wide_csv.parse_panel(csv_lines).observe(
                panel_metrics, *panel_summary_aggregates()
            ),
            QUARANTINE: wide_csv.find_rejected_lines(csv_lines).observe(
                reject_metrics, F.count("*").alias("n_rejected")
            ),
        }
        tables_with_load_id = {
            table: df.withColumn("load", load_id_col) for table, df in tables.items()
        }
        _, rejected = write_tables(self._store, load_id, tables_with_load_id)

        digests = lines.groupBy("file_id").agg(
            F.bit_xor(F.xxhash64("line_no", "line_text")).alias("digest")
        )
        # An interrupted attempt at this run may already have loaded a file that has since changed again.
        prior_outcome = F.when(
            F.col("known.run_no") == run_no, F.col("known.outcome")
        ).otherwise("unchanged")
        outcome = (
            F.when(F.isnull("known") | (prior_outcome == "new"), "new")
            .when(F.col("digest") == F.col("known.digest"), prior_outcome)
            .otherwise("changed")
        )
        file_metadata = (
            files.join(digests, "file_id", "left")
            .join(
                wide_csv.parse_panel(csv_lines)
                .groupBy("file_id")
                .agg(*panel_summary_aggregates()),
                "file_id",
                "left",
            )
            .join(
                rejected.groupBy("file_id").agg(F.count("*").alias("n_rejected")),
                "file_id",
                "left",
            )
            .fillna(0, STATS_COLUMNS[:3])
            .withColumns(
                {
                    "outcome": outcome,
                    "load": load_id_col,
                    "replaces": F.col("known.load"),
                    "run_no": F.lit(run_no),
                }
            )
            .drop("known", "share")
        )
        stats = literal_table(
            self._spark,
            [
                {"load": load_id, "run_no": run_no}
                | panel_metrics.get
                | reject_metrics.get
            ],
            LOADS.schema,
        )
        write_tables(self._store, load_id, {FILES: file_metadata, LOADS: stats})


def refresh_panel(
    spark: SparkSession, folder: str, output: str, commits: int = DEFAULT_NUM_COMMITS
) -> DataFrame:
    """Refresh the long-format panel from a folder of wide CSV files, reading only new and changed files.

    A changed file's rows and rejected lines are replaced. Returns one row per file with its outcome and statistics.
    A file with a blank first line has no header, and a zero-byte file is treated as not yet delivered. An interrupted
    run loses only its uncommitted loads, and the next run completes the work.
    """
    return FolderPanel(spark, output).refresh(folder, commits)
