"""Test substring deduplication against a reference implementation that indexes every sliding window."""

import random

import pytest

from pagesift.llm import substring_dedup
from pagesift.llm.substring_dedup import remove_repeated_passages
from tests.llm import corpus
from tests.support import rows_of

RNG = random.Random(8)
TEXTS = [
    *corpus.EDGE_CASE_TEXTS,
    corpus.apply_random_edits(RNG, corpus.EDGE_CASE_TEXTS[-1], 600),
    "again " * 70,
    *[corpus.make_topic_text("copy", 120)] * 20,
    corpus.make_topic_text("copy", 120).upper(),
    *(
        corpus.apply_random_edits(RNG, corpus.make_topic_text("family", 300), 5)
        for _ in range(40)
    ),
    *(
        f"{corpus.make_topic_text(f'a{i}', i)}\n{corpus.make_topic_text('quote', 48 + i % 5)}\t{i}"
        for i in range(30)
    ),
    *(
        f"{corpus.make_topic_text(f'b{i}', 40)} {corpus.make_topic_text('footer', 20)} {corpus.make_topic_text(f'c{i}', 40)}"
        for i in range(30)
    ),
    f"{corpus.make_topic_text('twice', 60)} " * 2,
]


def expected_kept_words(rows, window=50):
    def hash_windows(row):
        words = corpus.split_words(row["text"]) if row["doc_id"] is not None else []
        return [
            hash(tuple(words[start : start + window]))
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for row in rows:
        for key in hash_windows(row):
            min_doc_ids[key] = min(min_doc_ids.get(key, row["doc_id"]), row["doc_id"])
    for row in rows:
        duplicate_starts = [
            start
            for start, key in enumerate(hash_windows(row))
            if min_doc_ids[key] < row["doc_id"]
        ]
        removed_indices = {
            i for start in duplicate_starts for i in range(start, start + window)
        }
        kept_words = [
            word
            for i, word in enumerate(corpus.split_words(row["text"]))
            if i not in removed_indices
        ]
        yield row["doc_id"], kept_words, removed_indices


def assert_removals(result_df, rows, window=50):
    actual = []
    for row in rows_of(result_df):
        removed_indices = [
            i
            for span in row["removed_spans"]
            for i in range(span["first"], span["end"])
        ]
        kept_words = corpus.split_words(row["text"])
        assert (row["n_words"], row["n_removed"]) == (
            len(kept_words) + len(removed_indices),
            len(removed_indices),
        )
        assert all(row[name] == name for name in corpus.CONFLICTING_COLUMNS)
        actual.append(repr((row["doc_id"], kept_words, removed_indices)))
    expected = [
        repr((doc_id, kept_words, sorted(removed_indices)))
        for doc_id, kept_words, removed_indices in expected_kept_words(rows, window)
    ]
    assert sorted(map(hash, actual)) == sorted(map(hash, expected))


def test_handles_edge_cases(spark):
    rows = corpus.with_null_and_duplicate_ids(
        corpus.make_rows_with_ids(TEXTS), corpus.make_topic_text("copy", 70)
    )
    assert_removals(remove_repeated_passages(corpus.frame(spark, rows)), rows)


def test_prefix_length_grows_until_groups_fit_size_limit(
    spark, as_if_large, monkeypatch
):
    rows = corpus.with_null_and_duplicate_ids(
        corpus.make_rows_with_ids(
            [corpus.make_random_text(RNG, 60, 4) for _ in range(80)]
        )
    )
    prefix_lengths = []
    original_fn = substring_dedup._shared_suffixes
    monkeypatch.setattr(
        substring_dedup,
        "_shared_suffixes",
        lambda *args: prefix_lengths.append(args[1]) or original_fn(*args),
    )
    result_df = remove_repeated_passages(
        corpus.frame(spark, rows), window=10, prefix_words=3, group_leaves=8
    )
    assert_removals(result_df, rows, 10)
    assert prefix_lengths == [3, 6, 10]


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["b c d", "\n É  b\tc d\n\ne ", None]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    result_df = remove_repeated_passages(
        corpus.frame(spark, rows), window=3, prefix_words=1
    ).orderBy("doc_id")
    assert [row["text"] for row in rows_of(result_df)] == ["b c d", "\n É  e ", None]


def test_handles_empty_input_and_rejects_zero_window(spark):
    assert remove_repeated_passages(corpus.frame(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_repeated_passages(corpus.frame(spark, []), window=0)
