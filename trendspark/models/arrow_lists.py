"""Convert array columns between Spark and NumPy without creating a Python object per element."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def to_arrays(list_array: pa.ListArray, width: int | None = None) -> list[np.ndarray]:
    """Convert each list to a NumPy array, or to a matrix with ``width`` columns. Null elements become NaN."""
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    arrays = np.split(values, np.cumsum(list_array.value_lengths().to_numpy()))[:-1]
    return arrays if width is None else [array.reshape(-1, width) for array in arrays]


def to_lists(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert one-dimensional arrays to an Arrow list array. NaN elements become null."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.array(np.concatenate(arrays), from_pandas=True)
    )


def with_computed_columns(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    added_schema: str,
    compute: Callable[[pa.RecordBatch], Sequence[pa.Array]],
    max_batch_rows: int = 10_000,
) -> DataFrame:
    """Return ``passthrough_cols`` followed by the row-aligned columns that ``compute`` derives from each batch.

    Batches have at most ``max_batch_rows`` rows. Unlike a scalar UDF, the computation is never inlined
    into a filter, so it is not evaluated twice.
    """
    schema = StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(added_schema),
        ]
    )
    output_cols = schema.fieldNames()

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for start in range(0, input_batch.num_rows, max_batch_rows):
                batch = input_batch.slice(start, max_batch_rows)
                yield pa.record_batch(
                    [*batch.select(passthrough_cols).columns, *compute(batch)],
                    output_cols,
                )

    return df.mapInArrow(append_columns, schema)
