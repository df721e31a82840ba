"""Greedy string tiling with running Karp-Rabin fingerprints (Wise, 1993)."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np

from pagesift.llm.kernels.words import RollingHash


class TokenSequence:
    """A sequence of token hashes with a fingerprint for every seed (an n-gram of `min_match` tokens)."""

    def __init__(self, tokens: np.ndarray, min_match: int):
        self.tokens, self.min_match = tokens, min_match
        self.rolling = RollingHash(tokens)
        self.seeds = self.rolling.of(
            np.arange(max(len(tokens) - min_match + 1, 0)), min_match
        )


class _UnmarkedSeeds:
    """Tracks the start positions of seeds shared with another sequence, and the unmarked run length at each."""

    def __init__(self, sequence: TokenSequence, other: TokenSequence):
        self._rolling = sequence.rolling
        self._starts = np.flatnonzero(np.isin(sequence.seeds, other.seeds))
        self._room = len(sequence.tokens) - self._starts

    def longest(self) -> int:
        return int(self._room.max(initial=0))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        starts = self._starts[self._room >= length]
        return starts, self._rolling.of(starts, length)

    def mark(self, start: int, length: int) -> None:
        before_end = self._starts < start + length
        self._room[before_end] = np.minimum(
            self._room[before_end], start - self._starts[before_end]
        )


def greedy_string_tiling(
    pattern: TokenSequence, text: TokenSequence
) -> list[tuple[int, int, int]]:
    """Return tiles as (pattern start, text start, length), in the order they are marked.

    The longest match of unmarked tokens is marked first; ties go to the earliest in the pattern, then in the text.
    The match length is found by binary search using fingerprints, which avoids enumerating all matching pairs,
    even in periodic text.
    """
    pattern_seeds = _UnmarkedSeeds(pattern, text)
    text_seeds = _UnmarkedSeeds(text, pattern)

    def find_matches(length: int) -> tuple[np.ndarray, np.ndarray]:
        starts, fingerprints = pattern_seeds.windows(length)
        has_match = np.isin(fingerprints, text_seeds.windows(length)[1])
        return starts[has_match], fingerprints[has_match]

    tiles, length = [], len(pattern.tokens) + 1
    while True:
        lengths = range(
            pattern.min_match,
            min(length - 1, pattern_seeds.longest(), text_seeds.longest()) + 1,
        )
        num_matching_lengths = bisect_left(
            lengths, True, key=lambda n: not len(find_matches(n)[0])
        )
        if not num_matching_lengths:
            return tiles
        length, last_tile_end = lengths[num_matching_lengths - 1], 0
        for start, fingerprint in zip(*find_matches(length)):
            if start < last_tile_end:
                continue
            text_starts, text_fingerprints = text_seeds.windows(length)
            for text_start in text_starts[text_fingerprints == fingerprint]:
                if np.array_equal(
                    pattern.tokens[start : start + length],
                    text.tokens[text_start : text_start + length],
                ):
                    pattern_seeds.mark(start, length)
                    text_seeds.mark(text_start, length)
                    tiles.append((int(start), int(text_start), length))
                    last_tile_end = start + length
                    break
