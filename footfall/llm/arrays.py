"""NumPy utilities for vectorised processing of document batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _SPLITMIX[0]
    mixed ^= mixed >> 27
    mixed *= _SPLITMIX[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


@dataclass(frozen=True)
class RaggedArray:
    """Array of variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Create a view of an Arrow column of numeric lists. Null lists become empty rows."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        sizes = column.value_lengths().fill_null(0).to_numpy()
        return cls(column.flatten().to_numpy(), sizes_to_offsets(sizes))

    @classmethod
    def from_bytes(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Create a byte view of a string or binary column, which must not contain nulls."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary())
        _, offset_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def from_varints(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Decode a binary column encoded by ``to_varints``."""
        encoded = cls.from_bytes(column)
        varints = cls(
            encoded.values, np.append(0, np.flatnonzero(encoded.values >= 128) + 1)
        )
        payloads = (encoded.values & 127).astype(np.int64) << 7 * concat_ranges(
            0, varints.sizes
        )
        return cls(
            varints.reduce(np.add, payloads),
            np.searchsorted(varints.bounds, encoded.bounds),
        )

    @classmethod
    def concatenate(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate one or more ragged arrays along the row axis."""
        sizes = np.concatenate([array.sizes for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]), sizes_to_offsets(sizes)
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting unsigned values as signed for Spark."""
        values = self.values
        if values.dtype.kind == "u":
            values = values.view(f"i{values.itemsize}")
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), pa.array(values))

    def to_varints(self) -> pa.BinaryArray:
        """Encode each row's non-negative integers as varints, with seven payload bits per byte."""
        sizes = 1 + np.searchsorted(1 << np.arange(7, 63, 7), self.values, "right")
        encoded = (np.repeat(self.values, sizes) >> 7 * concat_ranges(0, sizes)).astype(
            np.uint8
        ) & 127
        offsets = sizes_to_offsets(sizes)
        encoded[offsets[1:] - 1] |= 128
        buffers = [
            None,
            pa.py_buffer(offsets[self.bounds].astype(np.int32)),
            pa.py_buffer(encoded),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at the given indices, in that order."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return RaggedArray(
            self.values[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def reduce(
        self, ufunc: np.ufunc, values: np.ndarray, empty: float = 0
    ) -> np.ndarray:
        """Reduce each row of ``values``, which must have the same layout as ``self.values``."""
        is_nonempty = self.bounds[:-1] < self.bounds[1:]
        result = np.full(len(self), empty, dtype=values.dtype)
        result[is_nonempty] = ufunc.reduceat(values, self.bounds[:-1][is_nonempty])
        return result

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's sorted distinct values and their counts within that row."""
        sorted_values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            sorted_values[start:end].sort()
        is_run_start = np.ones(len(sorted_values) + 1, dtype=bool)
        is_run_start[1:-1] = sorted_values[1:] != sorted_values[:-1]
        is_run_start[self.bounds] = True
        starts = np.flatnonzero(is_run_start)
        return RaggedArray(
            sorted_values[starts[:-1]], np.searchsorted(starts, self.bounds)
        ), np.diff(starts)
