"""Vectorized word tokenization, with words represented as byte spans and 64-bit hashes."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pagesift.llm.kernels.arrays import (
    sizes_to_offsets,
    from_binary_array,
    mix64,
    concat_ranges,
)

WHITESPACE = " \t\n\x0b\x0c\r"
_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_BASE = 0x9E3779B97F4A7C15


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    upper = string.ascii_uppercase if fold_case else ""
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + upper.lower()).encode()
    )


# Translation tables for text normalization. Each maps word separator bytes to a space.
VERBATIM = _build_translation_table(WHITESPACE, fold_case=False)
LOWER_CASE = _build_translation_table(WHITESPACE, fold_case=True)
NO_PUNCTUATION = _build_translation_table(
    WHITESPACE + string.punctuation, fold_case=True
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Word `i` is `data[starts[i]:ends[i]]`, and text `t` contains words `bounds[t]` to `bounds[t + 1] - 1`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return one hash per word, computed over all its bytes in 8-byte blocks."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        block_indices = concat_ranges(1, tail_counts)
        block_starts = (
            np.repeat(self.starts[long_words], tail_counts) + 8 * block_indices
        )
        tail_blocks = (
            blocks[block_starts]
            & _LOW_BYTE_MASKS[
                np.minimum(
                    np.repeat(self.ends[long_words], tail_counts) - block_starts, 8
                )
            ]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail_blocks + block_indices.view(np.uint64) * _BASE),
            sizes_to_offsets(tail_counts)[:-1],
        )
        return mix64(hashes)

    def gram_starts(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every n-gram of `length` words within a text, and the n-gram count per text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Normalize texts with `translation_table` and split them on its separators. A null text has no words."""
    raw, text_offsets = from_binary_array(texts)
    padded = np.insert(
        np.frombuffer(raw.translate(translation_table), np.uint8), text_offsets, _SPACE
    )
    in_word = padded != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return TokenizedTexts(
        padded.tobytes(),
        starts,
        ends,
        np.searchsorted(starts, text_offsets + np.arange(len(text_offsets))),
    )


class RollingHash:
    """Computes the Karp-Rabin fingerprint of any contiguous range of a hash sequence in constant time."""

    def __init__(self, hashes: np.ndarray):
        self._undo = np.cumprod(
            np.full(len(hashes) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), _BASE, np.uint64)),
            out=self._sums[1:],
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._undo[starts]
        )
