"""Manage the named results in a batch job's output directory."""

import hashlib
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendspark.sources import filesystem
from trendspark.sources.filesystem import join_path
from trendspark.sources.quoted_csv import read_csv, write_csv

_COMPLETE = "_COMPLETE"
_INITIAL_SETTINGS_NAME = "_started_with"


class InputsChangedError(RuntimeError):
    """Raised when a job restarts in an output directory created with different inputs or settings."""


class Outputs:
    """Named tables under one root. Each is marked complete only once it is fully written."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def resume(
        cls,
        spark: SparkSession,
        root: str,
        input_paths: Sequence[str],
        settings: object = None,
    ) -> "Outputs":
        """Open the output directory of a job that reuses completed outputs on restart.

        Existing and new outputs are only consistent if they come from the same input files and
        settings, so any change raises :class:`InputsChangedError`.
        """
        ensure_settings_unchanged(
            spark, root, fingerprint(spark, input_paths, settings)
        )
        return cls(spark, root)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return join_path(self.root, name)

    def is_complete(self, name: str) -> bool:
        """Return whether the named output was fully written."""
        return filesystem.exists(self.spark, join_path(self.root, name, _COMPLETE))

    def read(self, name: str) -> DataFrame:
        """Read a previously written table."""
        reader = (
            self.spark.read.schema(self._schemas[name])
            if name in self._schemas
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table and return it as read back from storage."""
        df.write.mode("overwrite").parquet(self.path(name))
        self._mark_complete(name)
        self._schemas[name] = df.schema
        return self.read(name)

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Like :meth:`write`, but write a CSV report. The part files preserve the input's sort order."""
        write_csv(df, self.path(name), mode="overwrite")
        self._mark_complete(name)
        return read_csv(self.spark, self.path(name), df.schema, line_ending="\n")

    def once(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the named table, building and writing it only if it is not yet complete."""
        return (
            self.read(name) if self.is_complete(name) else self.write(name, build_fn())
        )

    def save_once(self, name: str, save_fn: Callable[[str], object]) -> str:
        """Write a custom output with ``save_fn`` unless it is already complete, and return its path."""
        if not self.is_complete(name):
            save_fn(self.path(name))
            self._mark_complete(name)
        return self.path(name)

    def step(
        self, name: str, build_fn: Callable[[], DataFrame]
    ) -> Callable[[], DataFrame]:
        """Wrap :meth:`once` in a callable that can run concurrently with other steps."""
        return partial(self.once, name, build_fn)

    def _mark_complete(self, name: str) -> None:
        filesystem.touch(self.spark, join_path(self.root, name, _COMPLETE))


def ensure_settings_unchanged(spark: SparkSession, root: str, settings: object) -> None:
    """Record a hash of the settings on a directory's first use, and raise if later settings differ."""
    settings_hash = _digest(settings)
    stored_hashes = filesystem.list_marker_names(
        spark, join_path(root, _INITIAL_SETTINGS_NAME)
    )
    if not stored_hashes:
        filesystem.touch(spark, join_path(root, _INITIAL_SETTINGS_NAME, settings_hash))
    elif stored_hashes != [settings_hash]:
        raise InputsChangedError(
            f"{root} holds a run on other inputs or settings; use a new folder"
        )


def fingerprint(
    spark: SparkSession, input_paths: Sequence[str], settings: object = None
) -> str:
    """Return a hash of the settings and the input files' paths, sizes and modification times."""
    files_df = spark.read.load(
        sorted(set(input_paths)), format="binaryFile", recursiveFileLookup=True
    )
    files_hash = files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return _digest((files_hash, settings))


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:32]
