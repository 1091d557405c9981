"""Compressed sparse row (CSR) integer matrices with row-wise multiplication (Gustavson, 1978)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from trendspark.llm.arrays import (
    slice_by_weight,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from trendspark.llm.sorting import run_bounds, run_sums, stable_argsort

TERMS_PER_BATCH = 1 << 19


class Csr(NamedTuple):
    """A CSR matrix. Row ``i`` is ``data[indptr[i]:indptr[i + 1]]``; that slice of ``indices`` is its sorted columns."""

    indptr: np.ndarray
    indices: np.ndarray
    data: np.ndarray
    n_columns: int

    @classmethod
    def of_spans(cls, offsets: np.ndarray) -> "Csr":
        """Build the incidence matrix of consecutive spans: row ``i`` is 1 in columns ``offsets[i]:offsets[i + 1]``."""
        return cls(
            offsets,
            np.arange(offsets[-1]),
            np.ones(offsets[-1], np.int64),
            int(offsets[-1]),
        )

    @classmethod
    def of_terms(
        cls, indptr: np.ndarray, columns: np.ndarray, terms: np.ndarray, n_columns: int
    ) -> "Csr":
        """Build a matrix from each row's unsorted terms, summing terms that share a column."""
        keys = np.repeat(np.arange(len(indptr) - 1) * n_columns, np.diff(indptr))
        keys += columns
        if (keys[1:] < keys[:-1]).any():
            order = stable_argsort(keys)
            keys = keys[order]
            columns = columns[order]
            terms = terms[order]
        bounds = run_bounds(keys)
        entry_offsets = np.empty(len(keys) + 1, np.int64)
        entry_offsets[bounds] = np.arange(len(bounds))
        return cls(
            entry_offsets[indptr],
            columns[bounds[:-1]],
            run_sums(terms, bounds),
            n_columns,
        )

    @property
    def n_rows(self) -> int:
        """The number of rows, including empty rows."""
        return len(self.indptr) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return lengths_to_parent_indices(np.diff(self.indptr))

    def transposed(self) -> "Csr":
        """Return the transpose in CSR format."""
        order = (
            stable_argsort(self.indices)
            if (self.indices[1:] < self.indices[:-1]).any()
            else slice(None)
        )
        indptr = lengths_to_offsets(np.bincount(self.indices, minlength=self.n_columns))
        return Csr(indptr, self.rows()[order], self.data[order], self.n_rows)

    def row_products(
        self, right: "Csr", most_terms: int = TERMS_PER_BATCH
    ) -> Iterator[tuple[int, "Csr"]]:
        """Yield the product with ``right`` in batches of rows, each paired with the index of its first row.

        Each output row is a sum of rows of ``right``, weighted by the entries of the corresponding row of this matrix.
        A batch has at most ``most_terms`` terms or a single row, so a dense product never has to fit in memory at once.
        """
        starts = right.indptr[self.indices]
        lengths = np.diff(right.indptr)[self.indices]
        entry_offsets = lengths_to_offsets(lengths)
        row_offsets = entry_offsets[self.indptr]
        starts -= entry_offsets[:-1]
        for batch in slice_by_weight(np.diff(row_offsets), most_terms):
            left_slice = slice(self.indptr[batch.start], self.indptr[batch.stop])
            bounds = row_offsets[batch.start : batch.stop + 1]
            left_entries = lengths_to_parent_indices(lengths[left_slice])
            right_entries = starts[left_slice][left_entries] + np.arange(
                bounds[0], bounds[-1]
            )
            terms = self.data[left_slice][left_entries] * right.data[right_entries]
            yield batch.start, Csr.of_terms(
                bounds - bounds[0], right.indices[right_entries], terms, right.n_columns
            )

    def __matmul__(self, right: "Csr") -> "Csr":
        products = (product for _, product in self.row_products(right, 1 << 62))
        return next(products, self._replace(n_columns=right.n_columns))
