"""Bucket keys for candidate generation: similar shingle sets share a key, while unrelated sets rarely collide."""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np

from pagesift.kernels.sets import Sets, concat_ranges
from pagesift.settings import MinHashTables

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FREQUENCY_BITS = 6
_SIZE_CLASS_RATIO = 3
_MIN_THRESHOLD_FOR_PAIRS = Fraction(3, 10)
_MIN_THRESHOLD_FOR_TRIPLES = Fraction(6, 10)


def minhash_keys(sets: Sets, config: MinHashTables) -> Sets:
    """Compute one LSH key per hash table for each non-empty set by combining that table's MinHash values."""
    non_empty = sets.sizes > 0
    starts = sets.offsets[:-1][non_empty]
    values = sets.values.view(np.uint64)
    keys = np.zeros((config.tables, len(starts)), np.uint64)
    for table_idx, hash_idx in np.ndindex(config.tables, config.hashes_per_table):
        hash_seed = f"{config.seed}:{table_idx}:{hash_idx}".encode()
        odd_multiplier = np.uint64(
            int.from_bytes(hashlib.sha256(hash_seed).digest()[:8], "big") | 1
        )
        keys[table_idx] = keys[table_idx] * _HASH_MULTIPLIER + np.minimum.reduceat(
            values * odd_multiplier, starts
        )
    return Sets(non_empty * config.tables, keys.T.ravel())


def compute_minhash_signatures(sets: Sets, length: int) -> Sets:
    """Compute MinHash signatures from `length` fixed hash functions, truncated to 52 bits to fit a double exactly."""
    minhashes = minhash_keys(sets, MinHashTables(length, hashes_per_table=1))
    return Sets(minhashes.sizes, minhashes.values >> np.uint64(12))


def build_frequency_table(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a lookup table from a shingle's low bits to its log-scaled count. Unused slots are 0."""
    table = np.zeros(16 << len(shingles).bit_length(), np.uint8)
    log_counts = np.minimum(np.log2(counts) * 3, (1 << _FREQUENCY_BITS) - 1).astype(
        np.uint8
    )
    np.maximum.at(table, shingles & (len(table) - 1), log_counts)
    return table


def rare_pair_keys(
    sets: Sets, threshold: Fraction, freq_table: np.ndarray, triples: bool = False
) -> Sets:
    """Generate keys such that any two sets with Jaccard similarity above `threshold` share at least one.

    Uses prefix filtering with two shingles per key (Wang et al., "Local Similarity Search for Unstructured
    Text", SIGMOD 2016). Shingles are sorted by ascending frequency and hash-partitioned. If at most `max_missing`
    of a set's shingles are missing from its match, and its prefix has `max_missing + 1` shingles that are not first
    in their partition, then two shingles from one partition are also in the match. Whichever of the two prefixes
    ends first therefore contains a pair common to both.

    The partition count depends on the size class of the larger set, so a set also emits keys for each higher class
    that could contain a match. Any `freq_table` gives correct results; an accurate one keeps buckets small.

    With few distinct shingles, unrelated sets share pairs by chance. Setting `triples` applies the same argument to
    three shingles per partition, unless the threshold is so low that this would produce too many keys.
    """
    num_preceding = 2 if triples and threshold >= _MIN_THRESHOLD_FOR_TRIPLES else 1
    sorted_sets = _sort_by_frequency(sets, freq_table)
    numer = threshold.numerator
    denom = threshold.denominator
    set_id_chunks = [np.empty(0, np.int64)]
    key_chunks = [np.empty(0, np.uint64)]
    class_start = 1
    while class_start * numer < int(sets.sizes.max(initial=0)) * denom:
        class_end = class_start * _SIZE_CLASS_RATIO
        rows = np.flatnonzero(
            (sets.sizes < class_end) & (sets.sizes * denom > class_start * numer)
        )
        sizes = sets.sizes[rows]
        overlap_cutoff = np.where(
            sizes >= class_start,
            sizes * numer // denom,
            (sizes + class_start) * numer // (numer + denom),
        )
        max_missing = sizes - overlap_cutoff - 1
        num_partitions = _choose_partition_count(class_start, threshold, num_preceding)
        prefixes = sorted_sets.take(
            rows, at_most=max_missing + num_partitions * num_preceding + 1
        )
        set_ids, keys = (
            _build_prefix_keys(prefixes, max_missing, num_partitions, num_preceding)
            if num_partitions
            else (prefixes.owners(), prefixes.values)
        )
        set_id_chunks.append(rows[set_ids])
        key_chunks.append((keys + np.uint64(class_start)) * _HASH_MULTIPLIER)
        class_start = class_end
    set_ids = np.concatenate(set_id_chunks)
    return Sets(
        np.bincount(set_ids, minlength=len(sets)),
        np.concatenate(key_chunks)[np.argsort(set_ids, kind="stable")],
    )


def _choose_partition_count(
    class_start: int, threshold: Fraction, num_preceding: int
) -> int:
    """Choose the number of shingle partitions for a size class.

    More partitions mean fewer keys but longer prefixes. A match must share more than `num_preceding` shingles per
    partition on average.

    Zero means single shingles are used as keys. This applies to sets where one shared shingle can be enough for a
    match, and to very low thresholds, where large partitions would produce too many pairs.
    """
    if threshold < _MIN_THRESHOLD_FOR_PAIRS:
        return 0
    target_count = int(class_start * min(1 - threshold, threshold / 3))
    return min(max(target_count, 1), int(class_start * threshold) // num_preceding)


def _sort_by_frequency(sets: Sets, freq_table: np.ndarray) -> Sets:
    log_counts = freq_table[sets.values & (len(freq_table) - 1)].astype(np.uint64)
    values = log_counts << np.uint64(64 - _FREQUENCY_BITS) | sets.values.view(
        np.uint64
    ) >> np.uint64(_FREQUENCY_BITS)
    for set_values in np.split(values, sets.offsets[1:-1]):
        set_values.sort()
    return Sets(sets.sizes, values)


def _build_prefix_keys(
    prefixes: Sets, max_missing: np.ndarray, num_partitions: int, num_preceding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of set indices and prefix-filter keys.

    A shingle is eligible if at least `num_preceding` shingles precede it in its partition. Each of a set's first
    `max_missing + 1` eligible shingles is hashed with every combination of `num_preceding` of those predecessors.
    """
    set_ids = prefixes.owners()
    partition_ids = set_ids * num_partitions + (
        prefixes.values % np.uint64(num_partitions)
    ).astype(np.int64)
    sort_order = np.argsort(partition_ids, kind="stable")
    partition_sizes = np.bincount(partition_ids)
    partition_starts = (np.cumsum(partition_sizes) - partition_sizes)[partition_ids]
    rank_in_partition = np.empty_like(partition_ids)
    rank_in_partition[sort_order] = (
        np.arange(len(partition_ids)) - partition_starts[sort_order]
    )

    eligible_cumsum = np.concatenate(
        ([0], np.cumsum(rank_in_partition >= num_preceding))
    )
    indices = np.flatnonzero(
        eligible_cumsum[:-1] - eligible_cumsum[prefixes.offsets[set_ids]]
        <= max_missing[set_ids]
    )
    keys = prefixes.values[indices]
    for weight in np.cumprod(np.full(num_preceding, _HASH_MULTIPLIER)):
        predecessor_counts = rank_in_partition[indices]
        indices = sort_order[
            concat_ranges(partition_starts[indices], predecessor_counts)
        ]
        keys = prefixes.values[indices] * weight + np.repeat(keys, predecessor_counts)
    return set_ids[indices], keys
