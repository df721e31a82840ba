"""A read-only map from 64-bit hashes to rows of counts, stored as sorted hash arrays that workers memory-map.

The leading bits of a hash select its shard and then a slot of about six entries. These bits are implied by the sort
order, so only the bits after them are stored. Rows of counts are dictionary-encoded per shard. An entry therefore
takes about six bytes, and with 32 stored bits the false positive rate is about one in a billion.

Each file contains the arrays of one or more consecutive shards, followed by a footer of one `_LAYOUT` record per shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs

from pagesift.llm.kernels.arrays import sizes_to_offsets, mix64, find_run_starts
from pagesift.storage.task_files import locate, write_chunks_atomically

_SECTIONS = ("slot_starts", "tails", "codes", "rows")
_LAYOUT = np.dtype([(name, "<i8") for name in (*_SECTIONS, "slot_bits", "code_bytes")])
_MAX_UNMAPPED_BYTES = 256 << 20


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that fits them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each row across equal-length columns of non-negative integers."""
    hashes = np.uint64(len(columns) << 56)
    for column in columns:
        hashes = mix64(hashes + column.astype(np.uint64, copy=False))
    return hashes


def _leading_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    return (hashes >> 1 >> (63 - num_bits)).view(np.int64)


def shard_slices(
    sorted_hashes: np.ndarray, shard_bits: int
) -> Iterator[tuple[int, slice]]:
    """Return each non-empty shard with its slice of `sorted_hashes`."""
    shards = _leading_bits(sorted_hashes, shard_bits)
    starts = find_run_starts(shards).tolist()
    return zip(shards[starts].tolist(), map(slice, starts, [*starts[1:], len(shards)]))


@dataclass(frozen=True)
class ShardedHashTable:
    """A hash table of 2 ** shard_bits shards in 2 ** file_bits files under `folder`, with `width` counts per entry.

    Files are memory-mapped in place, so all workers on a machine share one copy in the page cache. This requires a
    locally mounted folder. On other filesystems, `find` loads the table into memory and fails if it exceeds 256 MB.
    `open_shard` supports any filesystem and table size.
    """

    folder: str
    shard_bits: int
    file_bits: int
    width: int
    stored_bits: int = 32
    _mapped: dict[int, np.ndarray] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def write(
        self, shard: int, hashes: np.ndarray, counts: Sequence[np.ndarray]
    ) -> None:
        """Write a shard's sorted, distinct hashes to a file. Atomic and idempotent, so task retries are safe."""
        slot_bits = max(len(hashes).bit_length() - 3, 1)
        slots, tails = self._split(hashes, slot_bits)
        codes, uniques = pd.factorize(hash_rows(counts))
        unique_indices = np.zeros(len(uniques), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        rows = np.column_stack(
            [column[unique_indices].astype("<i8") for column in counts]
        )
        arrays = [
            np.searchsorted(slots, np.arange((1 << slot_bits) + 1)).astype("<u4"),
            tails,
            narrowed(codes),
            rows,
        ]

        sections = [array.tobytes() + bytes(-array.nbytes % 8) for array in arrays]
        layout = (
            *sizes_to_offsets([*map(len, sections)])[:-1],
            slot_bits,
            arrays[2].itemsize,
        )
        write_chunks_atomically(
            *self._locate(shard), [*sections, np.array([layout], _LAYOUT).tobytes()]
        )

    def gather(self, file_idx: int, source_table: ShardedHashTable) -> None:
        """Compact shards into one file, one at a time. `source_table` is the same table with a file per shard."""
        shards_per_file = self._shards_per_file

        def iter_chunks() -> Iterator[bytes]:
            layouts = np.zeros(shards_per_file, _LAYOUT)
            bytes_written = 0
            for shard_idx in range(shards_per_file):
                content = source_table._read(file_idx * shards_per_file + shard_idx)
                layouts[shard_idx] = np.frombuffer(
                    content[-_LAYOUT.itemsize :], _LAYOUT
                )[0]
                for name in _SECTIONS:
                    layouts[name][shard_idx] += bytes_written
                bytes_written += len(content)
                yield content
            yield layouts.tobytes()

        write_chunks_atomically(*self._locate(file_idx), iter_chunks())

    def entry_numbers(
        self, shards: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        """Return compact, unique, positive ids for the entries at `positions` within their shards."""
        return (positions << self.shard_bits) + shards + 1

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up sorted hashes, returning the entry id and counts of each. Both are 0 for missing hashes."""
        entry_ids = np.zeros(len(hashes), np.int64)
        counts = np.zeros((len(hashes), self.width), np.int64)
        for file_idx, hash_slice in shard_slices(hashes, self.file_bits):
            hit_indices, *entries = self._search(
                self._content(file_idx), self._shards_per_file, hashes[hash_slice]
            )
            entry_ids[hash_slice][hit_indices], counts[hash_slice][hit_indices] = (
                entries
            )
        return entry_ids, counts

    def shards_of(self, hashes: np.ndarray) -> np.ndarray:
        return _leading_bits(hashes, self.shard_bits)

    def open_shard(self, shard: int) -> Callable[[np.ndarray], np.ndarray]:
        """Memory-map or read one shard, returning a function that looks up counts for its hashes (sorted or not)."""
        file_idx, shard_idx = divmod(shard, self._shards_per_file)
        filesystem, path = self._locate(file_idx)
        with (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        ) as source:
            footer_offset = source.seek(
                source.size() - self._shards_per_file * _LAYOUT.itemsize
            )
            starts = np.frombuffer(source.read(), _LAYOUT)[_SECTIONS[0]].tolist()
            offsets = [*starts, footer_offset if len(starts) > 1 else source.size()]
            source.seek(offsets[shard_idx])
            content = np.frombuffer(
                source.read_buffer(offsets[shard_idx + 1] - offsets[shard_idx]),
                np.uint8,
            )

        def lookup_counts(hashes: np.ndarray) -> np.ndarray:
            counts = np.zeros((len(hashes), self.width), np.int64)
            hit_indices, _, rows = self._search(content, 1, hashes)
            counts[hit_indices] = rows
            return counts

        return lookup_counts

    @property
    def _shards_per_file(self) -> int:
        return 1 << (self.shard_bits - self.file_bits)

    def _search(
        self, content: np.ndarray, shards_per_file: int, hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run a vectorised binary search in each hash's slot. Return the indices, entry ids and counts of the hits."""
        shards = self.shards_of(hashes)
        layout = (
            content[-shards_per_file * _LAYOUT.itemsize :]
            .view(_LAYOUT)
            .take(shards & (shards_per_file - 1))
        )
        words = content.view("<u4")
        tails = content.view(f"<u{self.stored_bits // 8}")

        slots, query_tails = self._split(hashes, layout["slot_bits"].astype(np.uint64))
        slots = slots + (layout["slot_starts"] >> 2)
        tails_start = layout["tails"] // tails.itemsize
        cursor = tails_start + words[slots]
        end = tails_start + words[slots + 1]
        for bit in reversed(range(int((end - cursor).max(initial=0)).bit_length())):
            probe = cursor + (1 << bit)
            cursor += (
                (probe < end) & (tails.take(probe, mode="clip") <= query_tails)
            ) * (1 << bit)
        hit_indices = np.flatnonzero((cursor < end) & (tails[cursor] == query_tails))

        positions = (cursor - tails_start)[hit_indices]
        layout = layout.take(hit_indices)
        code_offsets = layout["codes"] + positions * layout["code_bytes"]
        codes = (words[code_offsets >> 2] >> 8 * (code_offsets & 3)) & (
            (1 << 8 * layout["code_bytes"]) - 1
        )
        count_indices = ((layout["rows"] >> 3) + codes * self.width)[
            :, None
        ] + np.arange(self.width)
        return (
            hit_indices,
            self.entry_numbers(shards[hit_indices], positions),
            content.view("<i8").take(count_indices),
        )

    def _split(
        self, hashes: np.ndarray, slot_bits: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        remaining_bits = hashes << self.shard_bits
        tails = (remaining_bits << slot_bits) >> (64 - self.stored_bits)
        return (remaining_bits >> (64 - slot_bits)).view(np.int64), tails.astype(
            f"<u{self.stored_bits // 8}"
        )

    def _locate(self, file_idx: int) -> tuple[fs.FileSystem, str]:
        return locate(f"{self.folder}/{file_idx:06}.hashes")

    def _read(self, file_idx: int) -> bytes:
        filesystem, path = self._locate(file_idx)
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read()

    def _content(self, file_idx: int) -> np.ndarray:
        if file_idx not in self._mapped:
            filesystem, path = self._locate(file_idx)
            if isinstance(filesystem, fs.LocalFileSystem):
                self._mapped[file_idx] = np.asarray(np.memmap(path, np.uint8, "r"))
            elif (
                filesystem.get_file_info(path).size << self.file_bits
                <= _MAX_UNMAPPED_BYTES
            ):
                self._mapped[file_idx] = np.frombuffer(self._read(file_idx), np.uint8)
            else:
                raise OSError(
                    f"{self.folder} is too large for a worker's memory; put it in a mounted folder"
                )
        return self._mapped[file_idx]
