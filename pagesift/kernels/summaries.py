"""Per-task aggregations of tile matches. All except `every_pair` emit rows per document rather than per pair.

Each function takes the tiles and their match chunks and yields dicts of columns. `a` and `b` are the row indices of
the earlier and later document, which the caller uses to attach the document columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagesift.kernels.components import label_components
from pagesift.kernels.overlap import Matches

Columns = dict[str, np.ndarray]


def every_pair(tiles: pa.Table, pieces: Iterable[Matches]) -> Iterator[Columns]:
    for matches in pieces:
        yield _pairs(matches, slice(None))


def best_pairs(
    tiles: pa.Table, pieces: Iterable[Matches], prefer: Sequence[str]
) -> Iterator[Columns]:
    """Yield each later document's most similar pair per chunk, breaking ties by the `prefer` columns ascending."""
    sort_order = pc.sort_indices(
        tiles, [(name, "ascending") for name in prefer], null_placement="at_start"
    )
    row_ranks = np.argsort(sort_order.to_numpy())
    for matches in pieces:
        max_similarity = np.zeros(len(tiles))
        np.maximum.at(max_similarity, matches.later, matches.similarity)
        tied_indices = np.flatnonzero(
            matches.similarity == max_similarity[matches.later]
        )
        later = matches.later[tied_indices]
        tied_ranks = row_ranks[matches.earlier[tied_indices]]
        min_rank = np.full(len(tiles), len(tiles))
        np.minimum.at(min_rank, later, tied_ranks)
        yield _pairs(matches, tied_indices[tied_ranks == min_rank[later]])


def pair_counts(
    tiles: pa.Table,
    pieces: Iterable[Matches],
    cuts: Sequence[float],
    inclusive: bool,
    compared: Sequence[str],
) -> Iterator[Columns]:
    """Count pairs per later document and similarity level, along with element-wise matches in the `compared` arrays."""
    num_levels = len(cuts) + 1
    codes_by_column = {name: _encode_by_position(tiles[name]) for name in compared}
    for matches in pieces:
        bin_ids = matches.later * num_levels
        for threshold in cuts:
            bin_ids += (
                matches.similarity >= threshold
                if inclusive
                else matches.similarity > threshold
            )
        counts = np.bincount(bin_ids)
        nonzero_bins = np.flatnonzero(counts)
        columns = {
            "b": nonzero_bins // num_levels,
            "level": nonzero_bins % num_levels,
            "pairs": counts[nonzero_bins],
        }
        for name, codes in codes_by_column.items():
            num_equal = np.zeros(len(bin_ids), np.int16)
            for position_codes in codes:
                num_equal += (
                    position_codes[matches.earlier] == position_codes[matches.later]
                )
            columns[f"{name}_pairs"] = np.bincount(bin_ids, num_equal > 0)[
                nonzero_bins
            ].astype(np.int64)
            columns[f"{name}_positions"] = np.bincount(bin_ids, num_equal)[
                nonzero_bins
            ].astype(np.int64)
        yield columns


def spanning_links(
    tiles: pa.Table, pieces: Iterable[Matches], key: str
) -> Iterator[Columns]:
    """Yield, per chunk, each matched document's match count and the smallest `key` in its connected component."""
    keys, node_ids = np.unique(tiles[key].to_numpy(), return_inverse=True)
    for matches in pieces:
        degree = np.bincount(matches.earlier, minlength=len(tiles)) + np.bincount(
            matches.later, minlength=len(tiles)
        )
        rows = np.flatnonzero(degree)
        component_ids = label_components(
            node_ids[matches.earlier], node_ids[matches.later], len(keys)
        )
        yield {
            "b": rows,
            "linked_to": keys[component_ids[node_ids[rows]]],
            "matches": degree[rows],
        }


def _pairs(matches: Matches, selection: slice | np.ndarray) -> Columns:
    earlier, later, num_shared, similarity = (column[selection] for column in matches)
    return {
        "a": earlier,
        "b": later,
        "shared_shingles": num_shared,
        "jaccard_similarity": similarity,
    }


def _encode_by_position(arrays: pa.ChunkedArray) -> np.ndarray:
    """Dictionary-encode equal-length arrays into a matrix with one row per position and one column per document."""
    codes = (
        pc.list_flatten(arrays)
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices
    )
    return np.ascontiguousarray(codes.to_numpy().reshape(len(arrays), -1).T)
