"""Exact Jaccard similarity within tiles of documents, computed by matrix multiplication."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from pagesift.kernels.sets import Sets

_PACKED_ROWS = 256
_BLOCK_ROWS = 768
_MATCHES_PER_CHUNK = 250_000
# One cell of a matrix product is roughly this many times cheaper than processing one pair of equal values directly.
_MATMUL_SPEEDUP = 500


class Matches(NamedTuple):
    """Matching pairs as parallel arrays; `earlier` and `later` are row indices."""

    earlier: np.ndarray
    later: np.ndarray
    shared: np.ndarray
    similarity: np.ndarray


def find_matches(tiles: pa.Table, threshold: Fraction) -> Iterator[Matches]:
    """Match each `probe` row against the preceding `target` rows in its `tile`, yielding chunks of bounded size.

    Pairs that share a `met_in` value are skipped because another tile compares them. If the MinHash `buckets`
    column is present, pairs with no bucket in common are also skipped.
    """
    buffer: list[Matches] = []
    for block in _iter_block_matches(tiles, threshold):
        buffer.append(block)
        if sum(len(chunk.later) for chunk in buffer) >= _MATCHES_PER_CHUNK:
            yield _concat_matches(buffer)
            buffer = []
    if buffer:
        yield _concat_matches(buffer)


def _concat_matches(chunks: list[Matches]) -> Matches:
    return (
        chunks[0] if len(chunks) == 1 else Matches(*map(np.concatenate, zip(*chunks)))
    )


def _iter_block_matches(tiles: pa.Table, threshold: Fraction) -> Iterator[Matches]:
    tile_ids, is_probe, is_target = (
        tiles[name].to_numpy() for name in ("tile", "probe", "target")
    )
    shingles = Sets.from_arrow(tiles["shingles"])
    met_in = Sets.from_arrow(tiles["met_in"])
    bucket_keys = (
        Sets.from_arrow(tiles["buckets"]) if "buckets" in tiles.column_names else None
    )
    # Each document's contribution to the minimum overlap for a match, lowered slightly to allow for rounding error.
    min_overlap = (shingles.sizes * float(threshold / (1 + threshold)) * 0.9999).astype(
        np.float32
    )

    for rows in _pack_tiles(tile_ids):
        shingle_codes = _encode_repeated_values(shingles, rows, tile_ids)
        group_codes = _encode_repeated_values(met_in, rows, tile_ids)
        bucket_codes = (
            None
            if bucket_keys is None
            else _encode_repeated_values(bucket_keys, rows, tile_ids)
        )
        for later in _split_into_blocks(rows[is_probe[rows]]):
            for earlier in _split_into_blocks(
                rows[is_target[rows] & (rows < later[-1])]
            ):
                overlap = _count_intersections(
                    shingle_codes.take(later - rows[0]),
                    shingle_codes.take(earlier - rows[0]),
                )
                is_candidate = (
                    overlap > min_overlap[later, None] + min_overlap[earlier]
                ) & (later[:, None] > earlier)
                if len(group_codes.values) and is_candidate.any():
                    is_candidate &= (
                        _count_intersections(
                            group_codes.take(later - rows[0]),
                            group_codes.take(earlier - rows[0]),
                        )
                        == 0
                    )
                if bucket_codes is not None and is_candidate.any():
                    is_candidate &= (
                        _count_intersections(
                            bucket_codes.take(later - rows[0]),
                            bucket_codes.take(earlier - rows[0]),
                        )
                        > 0
                    )
                a = np.broadcast_to(earlier, is_candidate.shape)[is_candidate]
                b = np.repeat(later, is_candidate.sum(axis=1))
                num_shared = overlap[is_candidate].astype(np.int32)
                candidates = Matches(
                    a,
                    b,
                    num_shared,
                    num_shared / (shingles.sizes[a] + shingles.sizes[b] - num_shared),
                )
                is_match = candidates.similarity > float(threshold)
                if is_match.any():
                    yield (
                        candidates
                        if is_match.all()
                        else Matches(*(column[is_match] for column in candidates))
                    )


def _pack_tiles(tile_ids: np.ndarray) -> list[np.ndarray]:
    """Split row indices into batches of whole tiles. Small tiles are combined to amortize per-batch overhead."""
    starts = np.flatnonzero(np.concatenate(([True], tile_ids[1:] != tile_ids[:-1])))
    _, first_indices = np.unique(starts // _PACKED_ROWS, return_index=True)
    return np.split(np.arange(len(tile_ids)), starts[first_indices[1:]])


def _split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _BLOCK_ROWS] for start in range(0, len(rows), _BLOCK_ROWS)
    ]


def _encode_repeated_values(sets: Sets, rows: np.ndarray, tile_ids: np.ndarray) -> Sets:
    """Keep only values that repeat within a tile and dictionary-encode them from 0. Tiles never share a code."""
    selected_sets = sets.take(rows)
    set_ids = selected_sets.owners()
    codes, _ = pd.factorize(selected_sets.values ^ tile_ids[rows][set_ids])
    is_repeated = np.bincount(codes) > 1
    mask = is_repeated[codes]
    return Sets(
        np.bincount(set_ids[mask], minlength=len(rows)),
        (np.cumsum(is_repeated) - 1)[codes[mask]],
    )


def _count_intersections(left: Sets, right: Sets) -> np.ndarray:
    """Return the intersection size for every pair of left and right sets.

    Frequent values are counted with one matrix multiplication; the long tail of rare values is counted directly.
    """
    num_values = max(left.values.max(initial=0), right.values.max(initial=0)) + 1
    pair_counts = np.bincount(left.values, minlength=num_values) * np.bincount(
        right.values, minlength=num_values
    )
    is_frequent = pair_counts * _MATMUL_SPEEDUP > len(left) * len(right)
    counts = (
        _build_indicator_matrix(left, is_frequent)
        @ _build_indicator_matrix(right, is_frequent).T
    )

    is_rare = (pair_counts > 0) & ~is_frequent
    if is_rare.any():
        left_mask = is_rare[left.values]
        right_mask = is_rare[right.values]
        values = right.values[right_mask]
        inverted_index = Sets(
            np.bincount(values, minlength=num_values),
            right.owners()[right_mask][np.argsort(values)],
        )
        postings = inverted_index.take(left.values[left_mask])
        flat_indices = (
            np.repeat(left.owners()[left_mask], postings.sizes) * len(right)
            + postings.values
        )
        np.add.at(counts.reshape(-1), flat_indices, np.float32(1))
    return counts


def _build_indicator_matrix(sets: Sets, value_mask: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(sets), np.count_nonzero(value_mask)), np.float32)
    is_selected = value_mask[sets.values]
    matrix[
        sets.owners()[is_selected],
        (np.cumsum(value_mask) - 1)[sets.values[is_selected]],
    ] = 1
    return matrix
