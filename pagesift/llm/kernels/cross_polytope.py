"""Cross-polytope hashing (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015) and reranking."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from pagesift.llm.kernels.arrays import concat_ranges, find_run_starts

_HADAMARD_STEPS = 3
_MATRIX_CELLS = 1 << 21


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(n log n). Length n must be a power of two."""
    dim, num_columns = columns.shape
    for level in range(dim.bit_length() - 1):
        halves = columns.reshape(1 << level, 2, (dim >> level + 1) * num_columns)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(dim, num_columns) / math.sqrt(dim)


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH tables whose bucket keys combine a unit vector's nearest signed axes under several pseudo-random rotations.

    centre: subtracted from each vector so that data far from the origin is still distributed across buckets.
    signs: random sign diagonals, indexed by table, polytope and Hadamard step.
    axes: number of axes used by each polytope in a table.
    """

    centre: np.ndarray
    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, centre: np.ndarray, num_tables: int, min_buckets: int, seed: int
    ) -> CrossPolytopeLSH:
        """Create random tables, each with one full polytope plus enough extra axes to reach `min_buckets` buckets."""
        padded_dim = 1 << (len(centre) - 1).bit_length()
        axes = [padded_dim]
        while (
            remaining_factor := min_buckets
            / math.prod(2 * num_axes for num_axes in axes)
        ) > 1:
            axes.append(min(math.ceil(remaining_factor / 2), padded_dim))
        signs = np.random.default_rng(seed).choice(
            [-1.0, 1.0], (num_tables, len(axes), _HADAMARD_STEPS, padded_dim, 1)
        )
        return cls(centre, signs, tuple(axes))

    @property
    def buckets_per_table(self) -> int:
        return math.prod(2 * num_axes for num_axes in self.axes)

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the `num_probes` buckets most likely to contain neighbours, per vector and table.

        The vector's own bucket comes first. A vertex's cost is the squared gap between its score and the best
        vertex's score, and a bucket's cost is the sum over its vertices.
        """
        num_probes = min(num_probes, self.buckets_per_table)
        batch_size = max(_MATRIX_CELLS // (num_probes * 2 * self.axes[0]) // 4, 1)
        batches = np.array_split(vectors, len(vectors) // batch_size + 1)
        return np.concatenate(
            [self._probes(batch, num_probes) for batch in batches if len(batch)]
        )

    def _probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        centred = vectors - self.centre
        norms = np.linalg.norm(centred, axis=1)
        unit_vectors = np.pad(
            centred.T / np.where(norms > 0, norms, 1),
            [(0, self.axes[0] - len(self.centre)), (0, 0)],
        )
        keys_per_table = []
        for table_idx, polytopes in enumerate(self.signs):
            keys = np.full((len(vectors), 1), table_idx)
            costs = np.zeros((len(vectors), 1))
            for diagonals, num_axes in zip(polytopes, self.axes):
                rotated = unit_vectors
                for diagonal in diagonals:
                    rotated = hadamard_transform(rotated * diagonal)
                scores = np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T
                vertex_costs = (scores.max(axis=1, keepdims=True) - scores) ** 2
                costs = (costs[:, :, None] + vertex_costs[:, None, :]).reshape(
                    len(vectors), -1
                )
                best = (
                    costs.argmin(axis=1)[:, None]
                    if num_probes == 1
                    else costs.argsort(kind="stable")[:, :num_probes]
                )
                keys = np.take_along_axis(keys, best // (2 * num_axes), axis=1) * (
                    2 * num_axes
                ) + best % (2 * num_axes)
                costs = np.take_along_axis(costs, best, axis=1)
            keys_per_table.append(keys)
        return np.stack(keys_per_table, axis=1)


def find_k_nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, vector indices and exact Euclidean distances for each query's `k` nearest neighbours.

    Vectors with the query's own id are excluded. Candidates are selected with a matrix product, allowing a
    tolerance for rounding error. Ties are broken by the smaller id.
    """
    results = []
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    for batch in np.array_split(
        np.arange(len(queries)), len(queries) * len(vectors) // _MATRIX_CELLS + 1
    ):
        is_self = query_ids[batch, None] == ids
        approx_scores = np.where(
            is_self, np.inf, squared_norms - 2 * queries[batch] @ vectors.T
        )
        kth = min(k, len(ids)) - 1
        tolerance = 1e-12 * (squared_norms.max() + (queries[batch] ** 2).sum(axis=1))
        query_idx, vector_idx = np.nonzero(
            ~is_self
            & ~(
                approx_scores
                > (np.partition(approx_scores, kth)[:, kth] + tolerance)[:, None]
            )
        )
        query_idx = batch[query_idx]
        chunks = np.array_split(
            np.arange(len(query_idx)),
            len(query_idx) * vectors.shape[1] // _MATRIX_CELLS + 1,
        )
        distances = np.concatenate(
            [
                np.linalg.norm(
                    queries[query_idx[chunk]] - vectors[vector_idx[chunk]], axis=1
                )
                for chunk in chunks
            ]
        )
        order = np.lexsort([ids[vector_idx], distances, query_idx])
        starts = find_run_starts(query_idx[order])
        top_k = order[
            concat_ranges(starts, np.minimum(np.diff(starts, append=len(order)), k))
        ]
        results.append((query_idx[top_k], vector_idx[top_k], distances[top_k]))
    return tuple(np.concatenate(parts) for parts in zip(*results))
