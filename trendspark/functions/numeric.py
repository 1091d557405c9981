"""Numeric expressions that use null as the only missing value.

Spark orders NaN above every number, so an unhandled NaN passes ``> 0`` checks.
Inputs are cleaned once with :func:`finite_or_null`, so downstream code only has to handle nulls.
"""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers and false for null, NaN and infinite values."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def is_finite_array(values: ColumnOrName, size: Column | int) -> Column:
    """Return whether the array has exactly ``size`` elements, all finite. The result is never null."""
    return F.coalesce(
        (F.array_size(values) == size) & F.forall(values, is_finite), F.lit(False)
    )


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, terms)


def count_non_null(values: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise count of non-null values."""
    return total(F.isnotnull(value).cast("int") for value in values)


def sum_non_null(values: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise sum of non-null values, or 0 if there are none."""
    return total(F.coalesce(value, F.lit(0.0)) for value in values)


def mean_non_null(values: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise mean of non-null values, or null if there are none."""
    return F.try_divide(sum_non_null(values), count_non_null(values))


def floor_divide(value: ColumnOrName, divisor: Column | int) -> Column:
    """Return the integer quotient of two non-negative integers."""
    return F.call_function("div", as_column(value), F.lit(divisor))


def sigmoid(margin: ColumnOrName) -> Column:
    """Apply the logistic function. The result stays within [0, 1] even for extreme margins."""
    return 1 / (1 + F.exp(F.negative(margin)))
