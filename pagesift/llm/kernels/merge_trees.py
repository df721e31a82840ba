"""BPE merging using segment trees.

Each piece (pre-token) has one leaf per symbol. A leaf packs the merge rank of the pair starting at that symbol into
its high bits and its position into its low bits. Internal nodes hold the minimum of their children, so the root
identifies the leftmost lowest-rank pair. A merge updates up to three leaves, each in O(log n) time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from pagesift.llm.kernels.arrays import concat_ranges

REMOVED_ID = -1
_NO_MERGE = np.iinfo(np.int64).max
_LOCKSTEP_PIECES = 16
_LOCKSTEP_LEAVES = 1 << 16


class MergeRules:
    """BPE merge rules (left ID, right ID, merged ID) in rank order. For duplicate pairs, the last rule is kept."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        left_ids, right_ids, merged_ids = np.array(rules, np.int64).reshape(-1, 3).T
        pairs = pd.Index((left_ids << 32) + right_ids)
        keep_mask = ~pairs.duplicated(keep="last")
        self._pairs = pairs[keep_mask]
        self._merged = merged_ids[keep_mask]
        self._rank_of: dict[int, int] = {}

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply merges within each piece. Each token replaces its first symbol, and the rest become `REMOVED_ID`."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        heights = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for height in np.unique(heights[heights > 0]).tolist():
            pieces = np.flatnonzero(heights == height)
            if len(pieces) < _LOCKSTEP_PIECES:
                for piece in (slice(offsets[i], offsets[i + 1]) for i in pieces):
                    symbols[piece] = self._merge_one(symbols[piece].tolist(), height)
                continue
            batch_size = max(_LOCKSTEP_LEAVES >> height, 16 * _LOCKSTEP_PIECES)
            for batch in np.array_split(pieces, -(-len(pieces) // batch_size)):
                positions = concat_ranges(offsets[batch], lengths[batch])
                slots = concat_ranges(
                    np.arange(len(batch)) << (height + 1), lengths[batch]
                )
                padded = np.full(len(batch) << (height + 1), REMOVED_ID)
                padded[slots] = symbols[positions]
                symbols[positions] = self._merge_in_lockstep(padded, slots, height)[
                    slots
                ]
        return symbols

    def _merge_in_lockstep(
        self, ids: np.ndarray, occupied_slots: np.ndarray, height: int
    ) -> np.ndarray:
        """Apply merges to a batch of equal-height trees, with one merge per tree in each vectorized step.

        A tree's nodes and its piece's symbols start at the same `base`, a multiple of twice the number of leaves.
        """
        num_leaves = 1 << height
        next_pos = np.arange(len(ids)) + 1
        prev_pos = np.arange(len(ids)) - 1

        def compute_leaf_values(positions: np.ndarray) -> np.ndarray:
            ranks = self._pairs.get_indexer(
                (ids[positions] << 32) + ids[next_pos[positions]]
            )
            return np.where(
                ranks < 0, _NO_MERGE, (ranks << height) + (positions & (num_leaves - 1))
            )

        def update_leaves(
            base: np.ndarray, positions: np.ndarray, value: np.ndarray | int
        ) -> None:
            node = positions - base + num_leaves
            for _ in range(height):
                flat_idx = base + node
                tree[flat_idx] = value
                value = np.minimum(value, tree[flat_idx ^ 1])
                node >>= 1
            tree[base + 1] = value

        tree = np.full(len(ids), _NO_MERGE)
        tree[occupied_slots + num_leaves] = compute_leaf_values(occupied_slots)
        levels = tree.reshape(-1, 2 * num_leaves)
        for width in (num_leaves >> level for level in range(1, height + 1)):
            children = levels[:, 2 * width : 4 * width]
            levels[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        base = np.arange(0, len(ids), 2 * num_leaves)
        while len(base := base[tree[base + 1] != _NO_MERGE]):
            root = tree[base + 1]
            left = base + (root & (num_leaves - 1))
            right = next_pos[left]
            ids[left], ids[right] = self._merged[root >> height], REMOVED_ID
            next_pos[left] = successor = next_pos[right]
            prev_pos[successor] = left
            update_leaves(base, right, _NO_MERGE)
            update_leaves(base, left, compute_leaf_values(left))
            has_predecessor = left != base
            predecessor = prev_pos[left[has_predecessor]]
            update_leaves(
                base[has_predecessor], predecessor, compute_leaf_values(predecessor)
            )
        return ids

    def _merge_one(self, ids: list[int], height: int) -> list[int]:
        """Apply merges to a single piece in pure Python, where NumPy overhead would outweigh the speedup."""
        if not self._rank_of:
            self._rank_of = {
                pair: rank for rank, pair in enumerate(self._pairs.tolist())
            }
        num_leaves, length = 1 << height, len(ids)
        ids = [*ids, REMOVED_ID]
        next_pos = list(range(1, length + 2))
        prev_pos = list(range(-1, length))
        tree = [_NO_MERGE] * (2 * num_leaves)

        def update_leaf(pos: int) -> None:
            rank = self._rank_of.get((ids[pos] << 32) + ids[next_pos[pos]])
            node = pos + num_leaves
            value = _NO_MERGE if rank is None else (rank << height) + pos
            while node and tree[node] != value:
                tree[node] = value
                node, value = node >> 1, min(value, tree[node ^ 1])

        for position in range(length):
            update_leaf(position)
        while tree[1] != _NO_MERGE:
            rank, left = divmod(tree[1], num_leaves)
            right = next_pos[left]
            ids[left], ids[right] = int(self._merged[rank]), REMOVED_ID
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left
            for position in (right, left, prev_pos[left]) if left else (right, left):
                update_leaf(position)
        return ids[:length]
