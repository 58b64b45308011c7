"""Helpers for representing a batch of rows as flat NumPy arrays."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively, with every output bit depending on every input bit."""
    mixed = values.view(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort ascending and deduplicate. Several times faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def lookup_indices(value_set: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths)
    return offsets


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[np.ndarray]) -> Self:
        """Build a ragged array by concatenating one or more rows."""
        return cls(np.concatenate(rows), lengths_to_offsets([len(row) for row in rows]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def lengths(self) -> np.ndarray:
        """Return the number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values within each row by a boolean mask, keeping all rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array. Hashes become signed, as Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def transposed(self) -> Self:
        """Return the transpose of the matrix."""
        return type(self)(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        if dense.ndim == 2:
            return np.stack(
                [self @ column for column in np.ascontiguousarray(dense.T)], axis=1
            )
        terms = self.values * dense[self.columns]
        return np.bincount(self.rows, terms, minlength=self.shape[0]).astype(
            float, copy=False
        )
