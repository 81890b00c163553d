"""Sparse matrix products over the block of rows held by a single task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from touchledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Large enough to amortize one NumPy call per column, small enough to fit on any worker.
BLOCK_BYTES = 16 * 2**20


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate a task's record batches into larger batches of about `BLOCK_BYTES`."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BLOCK_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


class SparseRows:
    """A row-major sparse matrix, given by row lengths and each entry's column index and value."""

    def __init__(
        self,
        lengths: np.ndarray,
        columns: np.ndarray,
        width: int,
        values: np.ndarray | None = None,
    ) -> None:
        self.lengths = lengths
        self.columns = columns
        self.width = width
        self.values = np.ones(len(columns)) if values is None else values
        self.rows = np.repeat(np.arange(len(lengths)), lengths)

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(
            self.rows, self.values * vector[self.columns], len(self.lengths)
        )

    def weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the rows, transpose(A) * weights."""
        return np.bincount(self.columns, self.values * weights[self.rows], self.width)

    def leading(self, width: int) -> "SparseRows":
        """Return the submatrix of the first `width` columns."""
        mask = self.columns < width
        lengths = np.bincount(self.rows[mask], minlength=len(self.lengths))
        return SparseRows(lengths, self.columns[mask], width, self.values[mask])

    def gram_diagonal(self, weights: np.ndarray) -> np.ndarray:
        """Return the diagonal of transpose(A) * diag(weights) * A."""
        return np.bincount(
            self.columns, self.values**2 * weights[self.rows], self.width
        )

    def gram_lines(self, weights: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each non-empty column's index with its row of transpose(A) * diag(weights) * A.

        Each Gram row is a weighted sum of the rows with an entry in that column, so column pairs
        are never enumerated.
        """
        row_offsets = np.cumsum(self.lengths) - self.lengths
        entries_by_column = np.argsort(self.columns, kind="stable")
        column_counts = np.bincount(self.columns, minlength=self.width)
        for column, end in zip(
            np.flatnonzero(column_counts), np.cumsum(column_counts[column_counts > 0])
        ):
            column_entries = entries_by_column[end - column_counts[column] : end]
            rows = self.rows[column_entries]
            lengths = self.lengths[rows]
            shifts = row_offsets[rows] - (np.cumsum(lengths) - lengths)
            row_entries = np.repeat(shifts, lengths) + np.arange(lengths.sum())
            factors = np.repeat(weights[rows] * self.values[column_entries], lengths)
            yield column, np.bincount(
                self.columns[row_entries],
                factors * self.values[row_entries],
                self.width,
            )

    def gram(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted Gram matrix, transpose(A) * diag(weights) * A."""
        gram_matrix = np.zeros((self.width, self.width))
        for column, gram_row in self.gram_lines(weights):
            gram_matrix[column] = gram_row
        return gram_matrix
