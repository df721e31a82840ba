"""Rebatching utilities for the Arrow record batches that Spark passes to a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

_BATCH_ROWS = 10_000
# Bounds memory use: building a batch copies the text several times, and Python uses up to four bytes per character.
BATCH_CHARS = 1 << 20

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 1
) -> Iterator[pa.Table]:
    """Regroup batches so that no key spans two output tables. Input must be sorted by the integer column `key`."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if sum(map(len, buffer)) >= min_rows:
            last_key = buffer[-1][key][-1].as_py()
            end = int(np.searchsorted(batch[key].to_numpy(), last_key, side="right"))
            if end < len(batch):
                yield pa.Table.from_batches(
                    [*buffer, batch.slice(0, end)]
                ).combine_chunks()
                buffer, batch = [], batch.slice(end)
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def slice_by_bytes(rows: Rows, max_bytes: int) -> Iterator[Rows]:
    """Split `rows` into zero-copy slices of up to `max_bytes`, estimated from the average row size.

    Each slice has at least one row, except that empty input yields a single empty slice.
    """
    slice_size = max(len(rows) * max_bytes // max(rows.nbytes, 1), 1)
    return (
        rows.slice(start, slice_size)
        for start in range(0, max(len(rows), 1), slice_size)
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows one at a time, for inputs where a single row (such as a whole file) can be large."""
    for batch in batches:
        for row_idx in range(len(batch)):
            yield from batch.slice(row_idx, 1).to_pylist()


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches of bounded size. Missing fields become null."""
    buffer, num_chars = [], 0
    for row in rows:
        buffer.append(row)
        num_chars += sum(len(value) for value in row.values() if isinstance(value, str))
        if len(buffer) >= _BATCH_ROWS or num_chars >= BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, num_chars = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
