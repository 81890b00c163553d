"""Ragged arrays backed by flat NumPy arrays, for vectorized operations on variable-length rows."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Split `values` into consecutive rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Create a view of an Arrow column of numeric lists, which must not contain nulls."""
        lists = to_contiguous_array(lists)
        return cls.of_sizes(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @classmethod
    def from_bytes(
        cls, strings: pa.Array | pa.ChunkedArray, dtype: str = "u1"
    ) -> "Ragged":
        """Reinterpret a non-null Arrow string or binary column as rows of `dtype` values."""
        strings = to_contiguous_array(strings.cast(pa.large_binary()))
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same row sizes and the given values."""
        return Ragged(values, self.offsets)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        return Ragged.of_sizes(
            self.values[concat_ranges(self.offsets[row_indices], sizes)], sizes
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> "Ragged":
        """Deduplicate the values within each row."""
        encoded = pa.array(self.values).dictionary_encode()
        packed_keys, _ = run_length_encode(
            np.sort(self.owners << 32 | encoded.indices.to_numpy())
        )
        sizes = np.bincount(packed_keys >> 32, minlength=len(self))
        return Ragged.of_sizes(
            encoded.dictionary.to_numpy()[packed_keys & (2**32 - 1)], sizes
        )

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.LargeBinaryArray:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return an Arrow column as a single array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    ends = np.cumsum(sizes, dtype=np.int64)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(
        ends[-1] if len(ends) else 0
    )


def run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def batch_slices(sizes: np.ndarray, max_batch_size: int) -> Iterator[slice]:
    """Yield consecutive slices of `sizes` that sum to at most `max_batch_size` or hold one item."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        max_stop = np.searchsorted(
            ends, ends[start] - sizes[start] + max_batch_size, side="right"
        )
        stop = max(int(max_stop), start + 1)
        yield slice(start, stop)
        start = stop
