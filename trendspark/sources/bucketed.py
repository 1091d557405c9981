"""Parquet tables bucketed and sorted by a key, so that window functions and joins on that key avoid a shuffle.

Spark stores bucketing metadata only in a catalog. Here the caller supplies it, and the table is registered in the
session catalog only while it is written or opened. Any later session can therefore read it without needing a
metastore or leaving entries in one.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trendspark.sources import filesystem


@dataclass(frozen=True)
class BucketedTable:
    """A directory of at most ``buckets`` files. All rows for a ``key`` value are in one file, sorted by ``order``."""

    path: str
    schema: str
    key: str
    order: str
    buckets: int

    def write(self, df: DataFrame) -> None:
        """Write the DataFrame, overwriting any partial output from an earlier attempt."""
        spark = df.sparkSession
        writer = df.repartition(self.buckets, self.key).write.bucketBy(
            self.buckets, self.key
        )
        with _temporary_table_name(spark) as table_name:
            location = filesystem.qualify_path(spark, self.path)
            writer.sortBy(self.key, self.order).saveAsTable(
                table_name, "parquet", "overwrite", path=location
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with its bucketing visible to the optimizer. Filters on the key use bucket pruning."""
        bucket_spec = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}, {self.order}) INTO {self.buckets:d} BUCKETS"
        with _temporary_table_name(spark) as table_name:
            ddl = f"CREATE TABLE {table_name} ({self.schema}) USING parquet {bucket_spec} LOCATION {{location}}"
            spark.sql(ddl, location=filesystem.qualify_path(spark, self.path))
            return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. It is external, so its files and plans stay valid."""
    table_name = f"trendspark_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
