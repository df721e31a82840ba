"""Minimizer-anchored suffixes, and the per-task suffix subtrees used to find repeated spans."""

from __future__ import annotations

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from pagesift.llm.kernels.arrays import find_run_starts
from pagesift.llm.kernels.words import RollingHash, TokenizedTexts

_POSITION_MASK = np.uint64(0xFFFFFFFF)


def find_anchored_suffixes(
    words: TokenizedTexts, prefix_words: int, window: int
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the anchored suffixes that represent all sliding windows of the texts, and their per-text offsets.

    A window's anchor is the start of its minimizer: the smallest n-gram of `prefix_words` words, ordered by hash and
    then by position. Identical windows therefore have anchors with identical prefixes, and adjacent windows usually
    share an anchor. An anchor's windows cover the word range [`first`, `end`); `content` is the hash of that range.
    """
    rolling_hash = RollingHash(words.hashes())
    positions = np.arange(max(len(words.starts) - prefix_words + 1, 0))
    prefix_hashes = rolling_hash.of(positions, prefix_words)
    minimizers = (prefix_hashes & ~_POSITION_MASK) | positions.view(np.uint64)
    width = 1
    while step := min(width, window - prefix_words + 1 - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    window_starts = words.gram_starts(window)[0]
    window_anchors = (minimizers[window_starts] & _POSITION_MASK).view(np.int64)
    run_starts = find_run_starts(window_anchors)
    anchors = window_anchors[run_starts]
    starts = window_starts[run_starts]
    lengths = np.diff(run_starts, append=len(window_starts)) + window - 1
    offsets = np.searchsorted(starts, words.bounds)
    text_starts = np.repeat(words.bounds[:-1], np.diff(offsets))
    spans = {
        "first": starts - text_starts,
        "anchor": anchors - text_starts,
        "end": starts + lengths - text_starts,
    }
    hashes = {
        "prefix": prefix_hashes[anchors].view(np.int64),
        "content": rolling_hash.of(starts, lengths).view(np.int64),
    }
    return (
        hashes | {name: values.astype(np.int32) for name, values in spans.items()},
        offsets,
    )


class SuffixTree:
    """A compressed trie of the rows of `paths`, stored as leaf ranks and a longest common prefix (LCP) array.

    The leaves below an internal node are contiguous in sort order, with LCP values of at least the node's depth.
    """

    def __init__(self, paths: np.ndarray):
        paths = np.pad(paths, [(0, 0), (0, 1)])
        order = np.argsort(
            np.ascontiguousarray(paths)
            .view(f"S{paths.shape[1] * paths.itemsize}")
            .ravel()
        )
        mismatches = paths[order[1:]] != paths[order[:-1]]
        mismatches[:, -1] = True
        self._branch_depths = np.append(-1, mismatches.argmax(axis=1))
        self._places = np.argsort(order)

    def nodes_at(self, depth: int, leaves: np.ndarray) -> np.ndarray:
        """Return an ID for each leaf's shallowest ancestor that is at least `depth` words deep."""
        return np.cumsum(self._branch_depths < depth)[self._places[leaves]]


def find_repeated_spans(
    words: TokenizedTexts, anchors: np.ndarray, doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the indices of excerpts sharing a window with a lower-ID document, and the spans' start and end offsets.

    Each excerpt is one leaf: the suffix at its anchor, plus its left context. Leaves below a node of depth `d` share
    `d` words. They share a full window if the preceding `window - d` words also match, which is checked with a tree
    of the reversed left contexts. Combining all such ancestors of a leaf gives its maximal repeat.
    """
    symbols = np.pad(pd.factorize(words.hashes())[0].astype(np.uint32) + 1, window)
    counts = words.counts
    max_context = int(anchors.max())
    anchor_positions = words.bounds[:-1] + anchors + window
    suffixes = sliding_window_view(symbols, window)[anchor_positions] * (
        np.arange(window) < (counts - anchors)[:, None]
    )
    left_contexts = sliding_window_view(symbols, max_context)[
        anchor_positions - max_context, ::-1
    ] * (np.arange(max_context) < anchors[:, None])
    suffix_tree = SuffixTree(suffixes)
    context_tree = SuffixTree(left_contexts)

    starts = np.zeros(len(anchors), np.int64)
    ends = np.zeros(len(anchors), np.int64)
    for context_len in range(max_context + 1):
        leaves = np.flatnonzero(
            (context_len <= anchors) & (anchors - context_len + window <= counts)
        )
        nodes = suffix_tree.nodes_at(window - context_len, leaves) * (
            len(anchors) + 1
        ) + context_tree.nodes_at(context_len, leaves)
        group_ids, unique_nodes = pd.factorize(nodes)
        min_doc_ids = np.full(len(unique_nodes), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_ids, doc_ids[leaves])
        duplicates = leaves[doc_ids[leaves] > min_doc_ids[group_ids]]
        starts[duplicates] = anchors[duplicates] - context_len
        ends[duplicates] = np.maximum(ends[duplicates], starts[duplicates] + window)
    matched = np.flatnonzero(ends)
    return matched, starts[matched], ends[matched]
