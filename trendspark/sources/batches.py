"""Parquet tables written in numbered batches with exactly-once commits.

A batch writes ``<root>/<table>/batch=<n>`` for each of its tables, then an empty commit marker under
``<root>/_commits``. Readers see only committed batches. An interrupted batch stays invisible and is
overwritten on retry; committed files are immutable. Markers are nested in directories by millions and thousands, so
the cost of finding the latest commits does not grow with the number of batches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendspark.sources import filesystem
from trendspark.sources.filesystem import join_path

DELETED_COLUMN = "deleted"
BUCKET_COLUMN = "bucket"

# Tiered compaction interval, N. A batch whose number is a multiple of N also compacts the last N batches of a keyed
# table, a multiple of N^2 the last N^2, and so on. Per tier, a row is therefore rewritten only once and a reader
# scans at most N batches. This value is part of the storage format.
SNAPSHOT_INTERVAL = 32

_BATCH_COLUMN = "batch"
_CLUSTER_ROWS = 8192
_MARKER_LEVELS = (1_000_000, 1_000, 1)


class NoCommittedBatchError(LookupError):
    """Raised when a table is read before any batch has been committed."""


@dataclass(frozen=True)
class BatchTable:
    """Merge semantics and storage layout for a table whose batches all have the same columns.

    Without ``keys``, batches are appended. With keys, they are upserts and keys must be unique within
    a batch: the row with the highest ``version`` (by default, the batch number) is kept.
    If that row's optional ``deleted`` column is true, it is a tombstone and the key is deleted.

    A table with ``bucket`` among its keys is partitioned by bucket. An empty batch then writes no files, so the
    table must declare its ``schema``. To enable data skipping, its files are sorted by the date column ``period``,
    or otherwise sorted by the ``clustered_by`` column and written in small row groups.
    """

    name: str
    keys: tuple[str, ...] = ()
    version: str = _BATCH_COLUMN
    schema: str | None = None
    period: str | None = None
    clustered_by: str | None = None

    @property
    def merges(self) -> str:
        """The directory name for the table's compacted batches."""
        return f"{self.name}_merged"

    def merged_from(self, batch: int) -> int | None:
        """Return the first batch in the range that ``batch`` compacts, or None if it triggers no compaction."""
        span = 1
        while self.keys and batch and batch % (span * SNAPSHOT_INTERVAL) == 0:
            span *= SNAPSHOT_INTERVAL
        return None if span == 1 else 0 if batch == span else batch - span + 1


class BatchStore:
    """A store for the batch tables under one root. Assumes a single writer committing in ascending order."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._schemas: dict[str, StructType] = {}

    def committed(self, since: int = 0) -> list[int]:
        """Return the committed batch numbers in ascending order, starting at ``since``."""
        return sorted(self._newest_first(since))

    def next_batch(self) -> int:
        """Return the latest committed batch number plus one, or 0 if nothing is committed."""
        return next(self._newest_first(), -1) + 1

    def is_committed(self, batch: int) -> bool:
        """Return whether the batch has been committed."""
        return batch >= 0 and filesystem.exists(self.spark, self._marker(batch))

    def is_written(self, table: BatchTable, batch: int) -> bool:
        """Return whether the batch has written output for the table, committed or not."""
        return filesystem.exists(self.spark, self._path(table.name, batch))

    def write(self, table: BatchTable, batch: int, df: DataFrame) -> DataFrame:
        """Write one table's rows for a batch without committing, and return them as read back from storage."""
        if batch < self.next_batch():
            raise ValueError(
                f"batch {batch} is not newer than those committed in {self.root}"
            )
        self._save(table, table.name, batch, df)
        if (first_batch := table.merged_from(batch)) is not None:
            self._save(
                table, table.merges, batch, self._winners(table, batch, first_batch)
            )
        return self.read_batch(table, batch)

    def commit(self, batch: int, stamp: str | None = None) -> None:
        """Atomically commit all writes for the batch. The optional ``stamp`` identifies its inputs."""
        if stamp is not None:
            filesystem.write_text(
                self.spark, join_path(self.root, "_stamps", str(batch)), stamp
            )
        filesystem.touch(self.spark, self._marker(batch))

    def stamp_of(self, batch: int) -> str | None:
        """Return the batch's stamp, or None if the batch is uncommitted or has no stamp."""
        if not self.is_committed(batch):
            return None
        return filesystem.read_text(
            self.spark, join_path(self.root, "_stamps", str(batch))
        )

    def read_batch(self, table: BatchTable, batch: int) -> DataFrame:
        """Read the rows written by one batch."""
        return self.read_batches(table, [batch])

    def read_batches(self, table: BatchTable, batches: list[int]) -> DataFrame:
        """Read all rows written by the given batches, without deduplicating."""
        return self._scan(table, table.name, batches).drop(_BATCH_COLUMN)

    def read(
        self, table: BatchTable, including: int | None = None, since: int = 0
    ) -> DataFrame:
        """Read the table's current rows, optionally limited to batches from ``since`` onwards.

        A writer can pass its own uncommitted batch as ``including``.
        """
        df = self._winners(table, including, since)
        return (
            df.filter(~F.col(DELETED_COLUMN).eqNullSafe(True)).drop(DELETED_COLUMN)
            if DELETED_COLUMN in df.columns
            else df
        )

    def _winners(
        self, table: BatchTable, including: int | None, since: int
    ) -> DataFrame:
        """Combine batches and resolve upserts. Keep tombstones, which must still mask older rows after compaction."""
        delta_batches = [] if including is None else [including]
        compacted_batches = []
        remaining = self._newest_first(since)
        while (batch := next(remaining, None)) is not None:
            if (first_batch := table.merged_from(batch)) is None or first_batch < since:
                delta_batches.append(batch)
            else:
                compacted_batches.append(batch)
                remaining = self._newest_first(since, before=first_batch)
        sources = {table.name: delta_batches, table.merges: compacted_batches}
        scans = [
            self._scan(table, name, batches)
            for name, batches in sources.items()
            if batches
        ]
        if not scans:
            raise NoCommittedBatchError(f"no batch has been committed in {self.root}")
        df = (
            scans[0].unionByName(scans[1], allowMissingColumns=True)
            if len(scans) > 1
            else scans[0]
        )
        if table.keys and len(compacted_batches + delta_batches) > 1:
            value_cols = [name for name in df.columns if name not in table.keys]
            latest_values = (
                F.max_by(name, table.version).alias(name) for name in value_cols
            )
            df = df.groupBy(*table.keys).agg(*latest_values).select(*df.columns)
        return df.drop(_BATCH_COLUMN)

    def _marker(self, batch: int) -> str:
        return join_path(
            self.root,
            "_commits",
            *(str(batch // level_size) for level_size in _MARKER_LEVELS),
        )

    def _newest_first(self, since: int = 0, before: float = math.inf) -> Iterator[int]:
        """Iterate over committed batch numbers in descending order, listing directories lazily."""

        def walk_markers(
            directory: str, level_size: int, *sublevels: int
        ) -> Iterator[int]:
            for number in sorted(
                map(int, filesystem.list_marker_names(self.spark, directory)),
                reverse=True,
            ):
                if number * level_size < before:
                    yield from (
                        walk_markers(join_path(directory, str(number)), *sublevels)
                        if sublevels
                        else [number]
                    )

        return takewhile(
            lambda batch: batch >= since,
            walk_markers(join_path(self.root, "_commits"), *_MARKER_LEVELS),
        )

    def _save(self, table: BatchTable, name: str, batch: int, df: DataFrame) -> None:
        self._schemas[name], options = df.schema, {}
        if table.period:
            rebalanced_df = df.withColumn("_year", F.year(table.period)).hint(
                "rebalance", BUCKET_COLUMN, "_year"
            )
            df = rebalanced_df.drop("_year").sortWithinPartitions(
                BUCKET_COLUMN, table.period
            )
        elif table.clustered_by:
            df = df.hint("rebalance", BUCKET_COLUMN).sortWithinPartitions(
                BUCKET_COLUMN, table.clustered_by
            )
            options = {"parquet.block.row.count.limit": _CLUSTER_ROWS}
        partition_cols = [BUCKET_COLUMN] if BUCKET_COLUMN in table.keys else None
        df.write.options(**options).parquet(
            self._path(name, batch), mode="overwrite", partitionBy=partition_cols
        )

    def _scan(self, table: BatchTable, name: str, batches: list[int]) -> DataFrame:
        reader = self.spark.read.option("basePath", join_path(self.root, name))
        if table.schema:
            reader = reader.schema(f"{table.schema}, {_BATCH_COLUMN} bigint")
        elif name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(*(self._path(name, batch) for batch in batches))

    def _path(self, name: str, batch: int) -> str:
        return join_path(self.root, name, f"{_BATCH_COLUMN}={batch}")
