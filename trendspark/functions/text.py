"""String expressions for numbers and asset codes in manually maintained text files."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendspark.functions.numeric import ColumnOrName, as_column, finite_or_null

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal such as ``5``, ``-.5`` or ``1E-3`` as a double, returning null otherwise.

    A plain cast would also accept ``NaN``, ``inf``, hexadecimal and a ``d`` or ``f`` suffix.
    """
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def normalize_asset_code(code: ColumnOrName) -> Column:
    """Trim surrounding spaces from an asset code and lowercase its ASCII letters."""
    return F.translate(F.trim(code), string.ascii_uppercase, string.ascii_lowercase)


def isin_strings(column: str, values: Sequence[str]) -> Column:
    """Build an ``IN`` predicate for one or more strings in a single JVM call. Hex literals avoid escaping."""
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return F.expr(f"{column} IN ({literals})")
