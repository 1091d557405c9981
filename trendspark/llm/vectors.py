"""Validation, NumPy conversion and locality-sensitive hashing (LSH) of embedding columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Drop invalid vectors and deduplicate by ``vec_id``.

    Returns ``vec_id``, ``embedding`` in double precision, ``passthrough_cols`` and ``dimension``.
    Rows are dropped if the id is null or the vector is null, zero, or has a null or non-finite component.
    If an id has several valid vectors, the lexicographically smallest is kept.
    """
    embedding = F.col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, and array_min and array_max ignore nulls.
    max_abs = F.greatest(F.array_max(embedding), -F.array_min(embedding))
    has_no_nulls = F.size(F.array_compact(embedding)) == F.size(embedding)
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    min_row = F.min(F.struct("embedding", *passthrough_cols)).alias("row")
    deduped_df = (
        valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(min_row)
        .select("vec_id", "row.*")
    )
    return deduped_df.withColumns(
        {"embedding": embedding, "dimension": F.size("embedding")}
    )


def to_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a matrix with one row per vector."""
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def hyperplane_signatures(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Compute an LSH signature for each vector and each group of up to 32 hyperplanes.

    Each bit records which side of a plane the vector lies on, with the first plane in the most significant bit.
    Two vectors lie on the same side of a random plane with probability ``1 - angle / pi``.
    """
    n_signatures, n_bits, dimension = planes.shape
    bits = np.zeros((len(vectors), n_signatures, 32), bool)
    bits[:, :, :n_bits] = (vectors @ planes.reshape(-1, dimension).T > 0).reshape(
        len(vectors), n_signatures, n_bits
    )
    return (
        np.packbits(bits)
        .view(">u4")
        .reshape(len(vectors), n_signatures)
        .astype(np.uint32)
    )
