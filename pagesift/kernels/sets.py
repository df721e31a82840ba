"""Integer sets stored as flat offset and value arrays, so that operations on a batch can be vectorized."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


class Sets:
    """A ragged array of sets, where set `i` is `values[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, sizes: np.ndarray, values: np.ndarray):
        self.sizes = sizes.astype(np.int64)
        self.offsets = np.concatenate(([0], np.cumsum(self.sizes)))
        self.values = values

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> Sets:
        return cls(
            pc.list_value_length(lists).fill_null(0).to_numpy(),
            pc.list_flatten(lists).to_numpy(),
        )

    def to_arrow(self, nulls: pa.BooleanArray | None = None) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), self.values.view(np.int64), mask=nulls
        )

    def __len__(self) -> int:
        return len(self.sizes)

    def owners(self) -> np.ndarray:
        """Return the index of the set that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray, at_most: np.ndarray | None = None) -> Sets:
        """Select the sets at `indices`, optionally truncating each to its first `at_most` values."""
        sizes = (
            self.sizes[indices]
            if at_most is None
            else np.minimum(self.sizes[indices], at_most)
        )
        return Sets(sizes, self.values[concat_ranges(self.offsets[indices], sizes)])
