r"""Pre-tokenization: splitting texts into the pieces (pre-tokens) within which byte-level BPE merges apply.

The splits match the regex 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+ but are
computed for a whole batch of texts at once, by comparing the classes of adjacent characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_UNKNOWN, _LETTER, _NUMBER, _SYMBOL, _WHITE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!"}
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_CODE_POINTS = 0x110000


def is_utf8_start_byte(data: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that start a UTF-8 character."""
    return (np.frombuffer(data, np.uint8) & 0xC0) != 0x80


class PreTokenizer:
    """Splits texts into pieces. Each special token forms its own piece, which no other piece overlaps."""

    def __init__(self, special_tokens: Iterable[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile("|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._classes = np.zeros(_CODE_POINTS, np.uint8)

    def piece_bounds(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each piece, followed by `len(data)`."""
        text = data.decode()
        char_to_byte = np.append(np.flatnonzero(is_utf8_start_byte(data)), len(data))
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        classes = self._classify(code_points)

        char_offsets = np.searchsorted(char_to_byte, text_offsets).tolist()
        special_spans = self._special_spans(text, char_offsets)
        is_hard_boundary = np.zeros(len(code_points) + 1, bool)
        is_hard_boundary[
            char_offsets + [pos for span in special_spans for pos in span]
        ] = True

        is_boundary = is_hard_boundary.copy()
        ends_whitespace_run = (
            (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~is_hard_boundary[1:-1]
        )
        is_boundary[1:-1] |= (classes[1:] != classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_boundary[:-2] |= ends_whitespace_run
        for start, end in (match.span() for match in _CONTRACTION.finditer(text)):
            if is_boundary[start] and not is_hard_boundary[start + 1 : end].any():
                is_boundary[start + 1], is_boundary[end] = False, True
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return char_to_byte[is_boundary]

    def _special_spans(self, text: str, offsets: list[int]) -> list[tuple[int, int]]:
        if not (self._special and self._special.search(text)):
            return []
        return [
            match.span()
            for span in zip(offsets, offsets[1:])
            for match in self._special.finditer(text, *span)
        ]

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points using the tokenizers library, as its Unicode version can differ from Python's."""
        classes = self._classes[code_points]
        if classes.all():
            return classes
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code in np.unique(code_points[classes == _UNKNOWN]).tolist():
            matching_classes = (
                class_id
                for class_id, example in _CHAR_CLASS_EXAMPLES.items()
                if len(split(example + chr(code))) == 1
            )
            self._classes[code] = next(matching_classes, _WHITE)
        return self._classes[code_points]
