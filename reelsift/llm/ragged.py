"""Ragged arrays backed by one flat buffer, so each NumPy call processes a whole batch of documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> RaggedArray:
        return cls.from_lengths(
            list_array.flatten().to_numpy(), list_lengths(list_array)
        )

    @classmethod
    def stack(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate the rows of one or more ragged arrays, in order."""
        values, lengths = zip(*((array.values, array.lengths) for array in arrays))
        return cls.from_lengths(np.concatenate(values), np.concatenate(lengths))

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return concat_ranges(0, self.lengths)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.offsets)

    def take(self, indices: np.ndarray) -> RaggedArray:
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return RaggedArray.from_lengths(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def expand(self, lookup_table: RaggedArray) -> RaggedArray:
        """Replace each value with the contents of the ``lookup_table`` row it indexes."""
        gathered = lookup_table.take(self.values)
        return RaggedArray(gathered.values, gathered.offsets[self.offsets])

    def heads(self, max_length: int | np.ndarray) -> RaggedArray:
        """Truncate each row to its first ``max_length`` values."""
        lengths = np.clip(max_length, 0, self.lengths)
        return RaggedArray.from_lengths(
            self.values[concat_ranges(self.offsets[:-1], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def as_sets(self) -> RaggedArray:
        """Return the distinct values of each row in ascending order."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1])

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Booleans are summed as integers, and an empty row sums to 0."""
        non_empty_rows = np.flatnonzero(self.lengths)
        totals = np.zeros(
            len(self), np.int64 if self.values.dtype == bool else self.values.dtype
        )
        totals[non_empty_rows] = np.add.reduceat(
            self.values, self.offsets[non_empty_rows], dtype=totals.dtype
        )
        return totals


def list_lengths(list_array: pa.Array) -> np.ndarray:
    """Return the length of each list in an Arrow list array, with 0 for nulls."""
    return list_array.value_lengths().fill_null(0).to_numpy()


def index_in(values: np.ndarray, value_set: np.ndarray | pa.Array) -> np.ndarray:
    """Return the index of each value's first occurrence in ``value_set``, or -1 if it is missing."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``lengths`` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.add.accumulate(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the exclusive end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return (starts - offsets[:-1]).repeat(lengths) + np.arange(offsets[-1])


def covered_intervals(
    groups: np.ndarray, starts: np.ndarray, stops: np.ndarray, min_coverage: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the maximal ``(group, start, stop)`` ranges covered by at least ``min_coverage`` intervals of a group."""
    group_prefix = groups.astype(np.int64) << 32
    endpoints, inverse = np.unique(
        np.concatenate([group_prefix | starts, group_prefix | stops]),
        return_inverse=True,
    )
    coverage = np.cumsum(np.bincount(inverse, np.repeat([1, -1], len(groups))))
    start_keys, stop_keys = (
        endpoints[np.diff(coverage >= min_coverage, prepend=False)].reshape(-1, 2).T
    )
    return start_keys >> 32, start_keys & 0xFFFFFFFF, stop_keys & 0xFFFFFFFF


def chunk_boundaries(sizes: np.ndarray, target_size: int) -> list[int]:
    """Return boundaries that split items into chunks, each exceeding ``target_size`` by at most its last item."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // target_size
    return [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
