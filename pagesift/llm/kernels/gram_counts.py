"""Partial n-gram counts and their compact serialization format for shuffles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pagesift.llm.kernels.arrays import find_run_starts
from pagesift.llm.kernels.hash_arrays import narrowed, hash_rows, shard_slices

_PENDING_ROWS = 1 << 21


@dataclass(frozen=True)
class NgramCounts:
    """Distinct n-grams sorted by hash. `words` has one column per position, and `counts` holds additive columns."""

    hashes: np.ndarray
    words: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def summed(
        cls, words: list[np.ndarray], counts: list[np.ndarray] | None = None
    ) -> NgramCounts:
        """Group by n-gram and sum `counts`, or count occurrences if `counts` is None."""
        hashes = hash_rows(words)
        sort_indices = np.argsort(hashes)
        hashes = hashes[sort_indices]
        starts = find_run_starts(hashes)
        if counts is None:
            sums = [np.diff(starts, append=len(hashes))]
        else:
            sums = (
                np.add.reduceat(column[sort_indices], starts, dtype=np.uint64)
                for column in map(narrowed, counts)
            )
        first_indices = sort_indices[starts]
        return cls(
            hashes[starts],
            [narrowed(column)[first_indices] for column in words],
            list(map(narrowed, sums)),
        )

    def packed(self, shard_bits: int) -> Iterator[tuple[int, bytes]]:
        """Yield one compressed block per shard. Columns are split into byte planes so that they compress well."""
        columns = [*self.words, *self.counts]
        header = bytes(
            [len(self.words), len(columns), *(column.itemsize for column in columns)]
        )
        planes = np.concatenate(
            [column.view(np.uint8).reshape(-1, column.itemsize).T for column in columns]
        )
        planes = np.ascontiguousarray(planes)
        codec = pa.Codec("zstd", 1)
        for shard, shard_slice in shard_slices(self.hashes, shard_bits):
            row_count_bytes = (shard_slice.stop - shard_slice.start).to_bytes(4)
            yield shard, row_count_bytes + header + codec.compress(
                planes[:, shard_slice].tobytes(), asbytes=True
            )

    @classmethod
    def merged(cls, blocks: Iterable[bytes], order: int, width: int) -> NgramCounts:
        """Merge packed blocks incrementally so that memory scales with distinct n-grams. Missing counts are 0."""

        def flush_pending() -> NgramCounts:
            columns = [np.concatenate(parts) for parts in zip(*pending)]
            pending.clear()
            return cls.summed(columns[:order], columns[order:])

        pending, num_new_rows = [[np.zeros(0, np.uint8)] * (order + width)], 0
        for block in blocks:
            pending.append(_unpack_block(block, order + width))
            num_new_rows += len(pending[-1][0])
            if num_new_rows > max(_PENDING_ROWS, len(pending[0][0])):
                partial_counts = flush_pending()
                pending, num_new_rows = [
                    [*partial_counts.words, *partial_counts.counts]
                ], 0
        return flush_pending()


def get_ngram_order(block: bytes) -> int:
    """Return the number of words per n-gram in a packed block."""
    return block[4]


def _unpack_block(block: bytes, width: int) -> list[np.ndarray]:
    num_rows = int.from_bytes(block[:4])
    item_sizes = list(block[6 : 6 + block[5]])
    payload = pa.decompress(
        block[6 + len(item_sizes) :], num_rows * sum(item_sizes), "zstd"
    )
    planes = iter(np.frombuffer(payload, np.uint8).reshape(-1, num_rows))
    columns = [
        np.column_stack([next(planes) for _ in range(size)]).view(f"u{size}").ravel()
        for size in item_sizes
    ]
    return columns + [np.zeros(num_rows, np.uint8)] * (width - len(columns))
