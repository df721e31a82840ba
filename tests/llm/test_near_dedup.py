"""Test MinHash near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pagesift.llm import near_dedup
from pagesift.llm.kernels.minhash import (
    BayesLSHFilter,
    compute_minhashes,
    compute_shingle_sets,
)
from pagesift.llm.near_dedup import NearDuplicateConfig, group_near_duplicates
from tests.llm import corpus
from tests.support import assert_rows_equal

RNG = random.Random(5)
TEXTS = [
    *corpus.EDGE_CASE_TEXTS,
    *corpus.EDGE_CASE_TEXTS[:3],
    corpus.apply_random_edits(RNG, corpus.EDGE_CASE_TEXTS[-1], 100),
    *(
        "a b c d",
        "A  b\tc\nD",
        "a b c",
        "a b c d e",
        "again " * 5,
        "É b c d",
        "é b c d",
    ),
    *[corpus.make_topic_text("copy", 40)] * 30,
    *(
        corpus.apply_random_edits(
            RNG, corpus.make_topic_text("family", 150), RNG.randint(1, 4)
        )
        for _ in range(120)
    ),
    *(corpus.make_topic_text("chain", 100, 10 * step) for step in range(25)),
    *(
        f"{corpus.make_topic_text('menu', 80)} {corpus.make_topic_text(f'own{i // 2}', 20 + i % 2)}"
        for i in range(60)
    ),
    # Subsets with Jaccard similarity just below, at and just above the threshold.
    *(
        corpus.make_topic_text(f"edge{n_shared}", n_words)
        for n_shared in (74, 75, 76)
        for n_words in (104, n_shared + 4)
    ),
]


def shingles(text):
    words = corpus.split_words(corpus.lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def model(rows):
    shingle_sets = [
        (row["doc_id"], {*map(hash, shingles(row["text"]))})
        for row in rows
        if row["doc_id"] is not None
    ]
    components = {row["doc_id"]: row["doc_id"] for row in rows}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets, 2):
        if (
            components[id_a] != components[id_b]
            and 4 * min(len(set_a), len(set_b)) >= 3 * max(len(set_a), len(set_b)) > 0
        ):
            if 7 * len(set_a & set_b) >= 3 * (len(set_a) + len(set_b)):
                min_root, max_root = sorted((components[id_a], components[id_b]))
                components = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in components.items()
                }
    for row in corpus.with_passthrough_columns(rows):
        root = components[row["doc_id"]]
        yield row | {
            "n_shingles": len(shingles(row["text"])),
            "component_id": root,
            "kept": root == row["doc_id"],
        }


def test_handles_edge_cases(spark):
    rows = corpus.with_null_and_duplicate_ids(
        corpus.make_rows_with_ids(TEXTS), corpus.make_topic_text("copy", 40)
    )
    assert_rows_equal(
        group_near_duplicates(corpus.frame(spark, rows)), list(model(rows))
    )


def test_oversized_buckets_preserve_connected_components(spark, as_if_large):
    rows = corpus.with_null_and_duplicate_ids(
        corpus.make_rows_with_ids(TEXTS, seed=1), corpus.make_topic_text("copy", 41)
    )
    assert_rows_equal(
        group_near_duplicates(
            corpus.frame(spark, rows), NearDuplicateConfig(block_docs=12)
        ),
        list(model(rows)),
    )


SKEWED_CORPORA = {
    "template site with true copies": [
        f"{corpus.make_topic_text('menu', 80)} {corpus.make_topic_text(f'own{i % 600}', 20 - i // 600)}"
        for i in range(650)
    ],
    "copies that match only their original": [
        corpus.apply_random_edits(
            RNG, corpus.make_topic_text("original", 200), min(i, 1) * 5
        )
        for i in range(600)
    ],
    "a passage with more or less text after it": [
        f"{corpus.make_topic_text('passage', 94)} {corpus.make_topic_text(f'own{i}', 8 + i % 25)}"
        for i in range(600)
    ],
}


@pytest.mark.parametrize("texts", SKEWED_CORPORA.values(), ids=SKEWED_CORPORA)
def test_typical_skew_avoids_all_pairs_block_comparison(spark, monkeypatch, texts):
    rows = corpus.make_rows_with_ids(texts)
    row_counts, original_links = [], near_dedup._links
    monkeypatch.setattr(
        near_dedup,
        "_links",
        lambda df, rule: row_counts.append(df.count()) or original_links(df, rule),
    )
    assert_rows_equal(
        group_near_duplicates(
            corpus.frame(spark, rows), NearDuplicateConfig(block_docs=16)
        ),
        list(model(rows)),
    )
    assert sum(row_counts[1:]) < row_counts[0]


def test_empty_input(spark):
    assert group_near_duplicates(corpus.frame(spark, [])).collect() == []


@pytest.mark.parametrize(("shared", "least", "most"), [(150, 0.98, 1), (100, 0, 0.001)])
def test_bayes_lsh_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(
    shared, least, most
):
    n_pairs, set_size = 2000, (200 + shared) // 2
    texts = [
        corpus.make_topic_text(f"p{i}", set_size + 4, start)
        for i in range(n_pairs)
        for start in (0, set_size - shared)
    ]
    signatures = compute_minhashes(*compute_shingle_sets(pa.array(texts), 5), 256)
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(shared / 200, abs=0.005)
    assert match_rates.var() == pytest.approx(
        shared / 200 * (1 - shared / 200) / 256, rel=0.15
    )

    lsh_filter = BayesLSHFilter.plan(
        threshold=0.75, miss_probability=0.01, hashes=256, batch_hashes=32
    )
    candidates, _ = lsh_filter.survivors(
        signatures.astype(np.uint8),
        np.arange(0, 2 * n_pairs, 2),
        np.arange(1, 2 * n_pairs, 2),
    )
    assert least <= len(candidates) / n_pairs <= most
