"""Shingle sets, MinHash signatures, and sequential Bayesian pruning of candidate pairs within a tile."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, count

import numpy as np
import pyarrow as pa

from pagesift.llm.kernels.arrays import (
    sizes_to_offsets,
    from_binary_array,
    from_list_array,
    mix64,
    concat_ranges,
    reduce_rows,
    find_run_starts,
)
from pagesift.llm.kernels.words import LOWER_CASE, RollingHash, split_words

BOTH_SIDES = 0
# Signatures keep only one byte of each hash, so two different hashes collide with this probability.
_COLLISION_PROBABILITY = 1 / 256


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and their offsets.

    A non-empty text with fewer than `shingle_words` words produces a single shingle.
    """
    words = split_words(texts, LOWER_CASE)
    lengths = np.minimum(words.counts, shingle_words)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    hashes = RollingHash(words.hashes()).of(
        concat_ranges(words.bounds[:-1], counts), np.repeat(lengths, counts)
    )
    offsets = sizes_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], sizes_to_offsets(is_first[:-1])[offsets]


def compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, hashes: int
) -> np.ndarray:
    """Return `hashes` MinHash values per set, each the minimum under a 32-bit permutation, mixed to 64 bits."""
    values = shingles.astype(np.uint32)
    multipliers = mix64(np.arange(1, hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    non_empty = np.flatnonzero(np.diff(offsets))
    permuted = np.empty_like(values)
    starts = offsets[non_empty]
    minima = np.zeros((len(offsets) - 1, hashes), np.uint64)
    for i, multiplier in enumerate(multipliers):
        minima[non_empty, i] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    return mix64(minima + (np.arange(hashes, dtype=np.uint64) << 32))


def compute_band_keys(hashes: np.ndarray, num_bands: int, band_rows: int) -> np.ndarray:
    """Return one LSH bucket key per set and band. Different bands produce different keys."""
    return (
        hashes[:, : num_bands * band_rows]
        .reshape(len(hashes), num_bands, band_rows)
        .sum(axis=2)
        .view(np.int64)
    )


@dataclass(frozen=True)
class BayesLSHFilter:
    """Compares signatures batch by batch and prunes pairs that are very unlikely to reach the similarity threshold.

    This is the pruning rule of BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012). `least_matches[i]` is the
    minimum cumulative number of matching hashes that a pair needs after batch `i`.
    """

    batch_hashes: int
    least_matches: tuple[int, ...]

    @classmethod
    def plan(
        cls, threshold: float, miss_probability: float, hashes: int, batch_hashes: int
    ) -> BayesLSHFilter:
        """Build a filter that prunes when P(similarity >= threshold | matches) < miss_probability / num_batches.

        Under a uniform prior, the posterior match rate after m matches out of n is Beta(m + 1, n - m + 1). Its mass
        above r equals the binomial probability of at most m successes in n + 1 trials with success rate r.
        """
        match_rate = min(
            threshold + (1 - threshold) * _COLLISION_PROBABILITY, 1 - 1e-12
        )
        log_p = math.log(match_rate)
        log_q = math.log1p(-match_rate)
        num_batches = hashes // batch_hashes

        def compute_min_matches(trials: int) -> int:
            log_pmf = (
                math.log(math.comb(trials, k)) + k * log_p + (trials - k) * log_q
                for k in range(trials)
            )
            return min(
                sum(
                    cdf < miss_probability / num_batches
                    for cdf in accumulate(map(math.exp, log_pmf))
                ),
                trials - 1,
            )

        return cls(
            batch_hashes,
            tuple(
                compute_min_matches(batch * batch_hashes + 1)
                for batch in range(1, num_batches + 1)
            ),
        )

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that pass every batch, sorted by descending match count."""
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in enumerate(self.least_matches):
            hashes = signatures[
                :, batch * self.batch_hashes : (batch + 1) * self.batch_hashes
            ]
            matches += np.count_nonzero(hashes[left] == hashes[right], axis=1)
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
            if not len(left):
                break
        order = np.argsort(-matches, kind="stable")
        return left[order], right[order]


def find_spanning_edges(
    tiles: pa.Table, lsh_filter: BayesLSHFilter, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges between components, from candidate pairs verified by exact Jaccard similarity.

    Rows have `tile`, `side`, `reach`, `is_hub`, `component`, `bands`, `signature` and `shingles`. Two rows of a tile
    that share a band key are candidates if one is its hub, or if they are at most `reach` apart in that bucket and
    are not restricted to the same side. Hubs and adjacent rows are compared first, and a bucket is skipped once it
    forms a single component, so near-duplicates need only a linear number of comparisons.
    """
    tile, side, max_distance, is_hub = (
        tiles[name].to_numpy() for name in ("tile", "side", "reach", "is_hub")
    )
    bands = tiles["bands"].chunk(0).flatten().to_numpy().reshape(len(tiles), -1)
    signatures = np.frombuffer(
        from_binary_array(tiles["signature"].chunk(0))[0], np.uint8
    ).reshape(len(tiles), -1)
    shingles, offsets = from_list_array(tiles["shingles"].chunk(0))
    shingle_sets = np.split(shingles.to_numpy().view(np.uint64), offsets[1:-1])
    component = tiles["component"].to_numpy().copy()

    def verify_and_merge(
        left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        for a, b in zip(
            *(
                endpoints.tolist()
                for endpoints in lsh_filter.survivors(signatures, left, right)
            )
        ):
            if component[a] != component[b] and _meets_jaccard_threshold(
                shingle_sets[a], shingle_sets[b], threshold
            ):
                lower, higher = sorted((int(component[a]), int(component[b])))
                component[component == higher] = lower
                yield higher, lower

    hubs = np.flatnonzero(is_hub)
    start, end = (
        np.searchsorted(tile, tile[hubs], search_side)
        for search_side in ("left", "right")
    )
    hub = np.repeat(hubs, end - start)
    member = concat_ranges(start, end - start)
    shares_band = (bands[hub] == bands[member]).any(axis=1)
    yield from verify_and_merge(hub[shares_band], member[shares_band])

    keys = (bands + tile[:, None]).ravel()
    entries = np.argsort(keys, kind="stable")
    for distance in count(1):
        bucket_offsets = np.append(find_run_starts(keys[entries]), len(entries))
        rows = entries // bands.shape[1]
        sizes = np.diff(bucket_offsets)
        is_disconnected = reduce_rows(
            np.minimum, component[rows], bucket_offsets
        ) < reduce_rows(np.maximum, component[rows], bucket_offsets)
        entries = entries[
            np.repeat(is_disconnected & (sizes > distance), sizes)
            & (max_distance[rows] >= distance)
        ]
        if not len(entries):
            return
        paired = np.flatnonzero(keys[entries[distance:]] == keys[entries[:-distance]])
        (left, band), right = (
            np.divmod(entries[paired], bands.shape[1]),
            entries[paired + distance] // bands.shape[1],
        )
        is_candidate = (component[left] != component[right]) & (
            side[left] + side[right] == BOTH_SIDES
        )
        left, right, band = left[is_candidate], right[is_candidate], band[is_candidate]
        if distance > 1:
            is_first_shared_band = (bands[left] == bands[right]).argmax(axis=1) == band
            left, right = left[is_first_shared_band], right[is_first_shared_band]
        else:
            left, right = np.divmod(np.unique(left * len(tiles) + right), len(tiles))
        yield from verify_and_merge(left, right)


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> bool:
    intersection = int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )
    return (
        intersection * threshold.denominator
        >= (len(left) + len(right) - intersection) * threshold.numerator
    )
