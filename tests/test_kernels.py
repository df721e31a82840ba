"""Property-based tests for the array kernels."""

import gzip
import io
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagesift import MinHashTables
from pagesift.kernels.batches import rebatch_by_key
from pagesift.kernels.buckets import build_frequency_table, minhash_keys, rare_pair_keys
from pagesift.kernels.components import label_components
from pagesift.kernels.overlap import find_matches
from pagesift.kernels.sets import Sets
from tests import brute_force

deterministic_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def make_sets(lists):
    return Sets.from_arrow(pa.array(lists, pa.list_(pa.int64())))


def hashes(rng, count):
    return rng.integers(-(2**63), 2**63, count)


@deterministic_settings
@given(st.integers(1, 900), st.floats(0, 1), st.integers(1, 99), st.integers(0, 2**32))
def test_least_similar_match_shares_rare_pair_key(
    num_shared, split_ratio, threshold_pct, seed
):
    threshold = Fraction(threshold_pct, 100)
    rng = np.random.default_rng(seed)
    num_unique = min(-(-num_shared * 100 // threshold_pct) - 1 - num_shared, 2000)
    shared_hashes = hashes(rng, num_shared)
    unique_hashes = hashes(rng, num_unique)
    left, right = (
        np.concatenate([shared_hashes, part])
        for part in np.split(unique_hashes, [int(num_unique * split_ratio)])
    )
    assert brute_force.jaccard(set(left), set(right)) > threshold

    # Worst-case ordering: all shingles unique to either set sort before the shared ones.
    frequencies = build_frequency_table(shared_hashes, np.full(num_shared, 1000))
    keys = (
        rare_pair_keys(make_sets([left, [], right]), threshold, frequencies)
        .to_arrow()
        .to_pylist()
    )
    assert set(keys[0]) & set(keys[2])
    assert keys[1] == []


@deterministic_settings
@given(st.integers(1, 900), st.floats(0, 1), st.integers(50, 99), st.integers(0, 2**32))
def test_least_similar_match_shares_rare_triple_key(
    num_shared, split_ratio, threshold_pct, seed
):
    threshold = Fraction(threshold_pct, 100)
    rng = np.random.default_rng(seed)
    num_unique = -(-num_shared * 100 // threshold_pct) - 1 - num_shared
    shared_hashes = hashes(rng, num_shared)
    unique_hashes = hashes(rng, num_unique)
    left, right = (
        np.concatenate([shared_hashes, part])
        for part in np.split(unique_hashes, [int(num_unique * split_ratio)])
    )
    assert brute_force.jaccard(set(left), set(right)) > threshold

    frequencies = build_frequency_table(shared_hashes, np.full(num_shared, 1000))
    keys = (
        rare_pair_keys(
            make_sets([left, [], right]), threshold, frequencies, triples=True
        )
        .to_arrow()
        .to_pylist()
    )
    assert set(keys[0]) & set(keys[2])
    assert keys[1] == []


def test_rare_pair_keys_exclude_frequent_shingles():
    rng = np.random.default_rng(0)
    footer = hashes(rng, 40)
    pages = make_sets([np.concatenate([footer, hashes(rng, 100)]) for _ in range(200)])
    keys = rare_pair_keys(
        pages, Fraction(3, 4), build_frequency_table(footer, np.full(40, 200))
    )
    assert len(set(keys.values)) == len(keys.values) < len(pages.values)


@pytest.mark.parametrize("layout", [MinHashTables(4, 1), MinHashTables(20, 4)])
@pytest.mark.parametrize("shared", [30, 76])
def test_minhash_recall_matches_prediction(layout, shared):
    rng = np.random.default_rng(shared)
    unions = [hashes(rng, 100) for _ in range(3000)]
    num_unique = (100 - shared) // 2
    left_keys, right_keys = (
        minhash_keys(make_sets([union[part] for union in unions]), layout)
        for part in np.s_[num_unique:, :-num_unique]
    )
    shares_key = (
        (left_keys.values == right_keys.values)
        .reshape(len(unions), layout.tables)
        .any(axis=1)
    )
    assert shares_key.mean() == pytest.approx(layout.recall_at(shared / 100), abs=0.025)


def test_empty_sets_have_no_keys():
    assert minhash_keys(
        make_sets([[], None]), MinHashTables()
    ).to_arrow().to_pylist() == [[], []]


@pytest.mark.parametrize(
    ("docs", "tile_count", "vocabulary"),
    [(900, 1, 14), (900, 1, 3000), (1200, 300, 10)],
)
def test_finds_matches_within_tiles(docs, tile_count, vocabulary):
    rng = np.random.default_rng(docs + vocabulary)
    shingle_hashes = hashes(rng, vocabulary)
    templates = [rng.choice(shingle_hashes, 9, replace=False) for _ in range(200)]
    rows = [
        {
            "tile": int(tile),
            "probe": rng.random() < 0.9,
            "target": rng.random() < 0.9,
            "met_in": rng.choice(6, rng.integers(3), replace=False).tolist(),
            "shingles": templates[rng.integers(200)][: rng.integers(4, 10)].tolist(),
        }
        for tile in np.sort(rng.choice(hashes(rng, tile_count), docs))
    ]
    expected = [
        (i, j, float(score))
        for (i, a), (j, b) in combinations(enumerate(rows), 2)
        if a["tile"] == b["tile"]
        and a["target"]
        and b["probe"]
        and not set(a["met_in"]) & set(b["met_in"])
        if (score := brute_force.jaccard(set(a["shingles"]), set(b["shingles"])))
        > Fraction(3, 5)
    ]
    batches = find_matches(pa.Table.from_pylist(rows), Fraction(3, 5))
    assert (
        sorted(
            match
            for batch in batches
            for match in zip(batch.earlier, batch.later, batch.similarity)
        )
        == expected
    )
    assert expected


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_component_label_is_min_node_id(edges):
    expected = list(range(30))
    for src, dst in edges:
        low, high = sorted((expected[src], expected[dst]))
        expected = [low if root == high else root for root in expected]
    assert (
        label_components(*np.array(edges, int).reshape(-1, 2).T, 30).tolist()
        == expected
    )


@deterministic_settings
@given(st.lists(st.integers(-5, 5)), st.integers(1, 6), st.integers(1, 9))
def test_rebatching_never_splits_key_across_batches(keys, batch_rows, min_rows):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    key_batches = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", min_rows)
    ]
    assert sum(key_batches, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in key_batches) == len(set(keys))


# Synthetic fragments of deliberately corrupted archive text.
FRAGMENTS = [
    b"WARC/1.0",
    b"WARC/",
    b"1.0",
    b"\r",
    b"\n",
    b"x",
    "é€".encode(),
    b"\xe2\x82",
    b"\xff",
    b"\xf0\x9f",
]
