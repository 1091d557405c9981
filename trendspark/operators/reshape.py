"""Reshaping helpers for stacking rows, dropping nulls and building literal tables."""

import datetime
import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def stack(
    df: DataFrame,
    id_columns: Sequence[str],
    projections: Iterable[Mapping[str, object]],
) -> DataFrame:
    """Return one row per input row and projection: ``id_columns`` followed by the projected columns.

    Every projection maps the same names to columns or literals. Unlike a union with one branch
    per projection, this computes the input only once.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in projection.items()))
        for projection in projections
    ]
    return df.select(*id_columns, F.inline(F.array(*structs)))


def drop_nulls_without_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``, like ``dropna`` but without predicate pushdown.

    Use this for columns derived from large expressions. The optimizer would inline them into a
    filter, evaluating them twice and making the generated method too large for the JIT compiler.
    An ``explode`` that emits zero or one row is not pushed down.
    """
    singleton_or_null = F.expr(
        f"if({' AND '.join(f'{name} IS NOT NULL' for name in columns)}, array(0), NULL)"
    )
    return df.withColumn("_copy", F.explode(singleton_or_null)).drop("_copy")


def literal_rows(records: Sequence[Mapping[str, object]], schema: str) -> Column:
    """Convert a short list of records to a literal array of structs, for indexing or ``inline``."""
    return F.from_json(
        F.lit(json.dumps(records, default=datetime.date.isoformat)),
        f"array<struct<{schema}>>",
    )


def literal_table(
    spark: SparkSession, records: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a DataFrame from the ``schema`` fields of a short list of records, without a Python worker."""
    return spark.sql("SELECT 1").select(F.inline(literal_rows(records, schema)))
