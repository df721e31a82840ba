"""Test greedy string tiling against a brute-force reference over all document and benchmark item pairs."""

import re
import string

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pagesift.llm.decontamination import (
    TilingConfig,
    find_benchmark_overlaps,
    flag_contaminated,
)
from pagesift.llm.kernels.arrays import mix64
from pagesift.llm.kernels.tiling import TokenSequence, greedy_string_tiling
from tests.llm import corpus
from tests.support import assert_rows_equal

BOILERPLATE_PHRASE = "which of the following statements is true about"
BENCHMARK_ITEMS = [
    (1, corpus.make_topic_text("exam", 40)),
    (0, corpus.make_topic_text("exam", 40)),
    (2, corpus.make_topic_text("exam", 40) + "?"),
    (None, corpus.make_topic_text("nameless", 12)),
    (3, None),
    (4, "too short to match"),
    (5, "again " * 30),
    (6, BOILERPLATE_PHRASE),
    *(
        (10 + i, f"{BOILERPLATE_PHRASE} {corpus.make_topic_text(f'quiz{i}', 20)}")
        for i in range(8)
    ),
]
TEXTS = [
    *corpus.EDGE_CASE_TEXTS,
    f"{corpus.EDGE_CASE_TEXTS[-1]} {corpus.make_topic_text('nameless', 12)}",
    corpus.make_topic_text("exam", 40).upper().replace(" ", ",\n"),
    " filler ".join(
        corpus.make_topic_text("exam", 5, start) for start in (35, 0, 20, 10, 30, 5)
    ),
    " filler ".join(
        corpus.make_topic_text("exam", 4, start) for start in range(0, 40, 4)
    ),
    *(corpus.make_topic_text("exam", n_words) for n_words in (19, 20)),
    f"{corpus.make_topic_text('exam', 10)} " * 4,
    "too short to match",
    "again " * 14,
    *(
        f"{corpus.make_topic_text(f'quiz{i % 8}', 4 + i % 4)} and {BOILERPLATE_PHRASE}"
        for i in range(20)
    ),
]


def tokens(text):
    return corpus.split_words(
        re.sub(f"[{re.escape(string.punctuation)}]", " ", corpus.lower(text))
    )


def reference_greedy_tiling(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(pattern_pos, text_pos):
        pairs = enumerate(
            zip(pattern[pattern_pos:], text[text_pos : text_pos + len(pattern)])
        )
        mismatches = (i for i, (left, right) in pairs if left is None or left != right)
        return next(mismatches, min(len(pattern) - pattern_pos, len(text) - text_pos))

    while True:
        unmatched_tokens = set(pattern) - {None}
        text_positions = [
            text_pos for text_pos, token in enumerate(text) if token in unmatched_tokens
        ]
        candidates = [
            (i, j)
            for i, token in enumerate(pattern)
            for j in text_positions
            if token == text[j]
        ]
        pattern_pos, text_pos = max(
            candidates, key=lambda pair: match_length(*pair), default=(len(pattern), 0)
        )
        if (longest := match_length(pattern_pos, text_pos)) < min_match:
            return tiles
        tiles.append((pattern_pos, text_pos, longest))
        pattern[pattern_pos : pattern_pos + longest] = text[
            text_pos : text_pos + longest
        ] = [None] * longest


def compute_item_coverage(text, items):
    """Return coverage by item ID for benchmark items that are at least 50% covered by the text."""
    doc_tokens, coverage_by_item = tokens(text), {}
    for item in {item for _, item in items if tokens(item)}:
        coverage = sum(
            tile[2] for tile in reference_greedy_tiling(tokens(item), doc_tokens, 5)
        ) / len(tokens(item))
        if coverage >= 0.5:
            coverage_by_item[
                min(item_id for item_id, item_text in items if item_text == item)
            ] = coverage
    return coverage_by_item


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(
        [(*item, 1) for item in items], "item_id long, text string, seeds int"
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=30),
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiling_matches_reference(pattern, text, min_match):
    sequences = (
        TokenSequence(mix64(np.array(values, np.uint64)), min_match)
        for values in (pattern, text)
    )
    assert greedy_string_tiling(*sequences) == reference_greedy_tiling(
        pattern, text, min_match
    )


def test_large_data_path_handles_edge_cases_and_common_seeds(spark, as_if_large):
    rows = corpus.with_null_and_duplicate_ids(
        corpus.make_rows_with_ids(TEXTS), corpus.make_topic_text("exam", 30)
    )
    expected = []
    for row in corpus.with_passthrough_columns(rows):
        coverage = compute_item_coverage(row["text"], BENCHMARK_ITEMS)
        best_id = min(
            coverage, key=lambda item_id: (-coverage[item_id], item_id), default=None
        )
        metrics = {
            "contaminated": bool(coverage),
            "n_items": len(coverage),
            "item_id": best_id,
            "coverage": coverage.get(best_id, 0),
        }
        expected.append(row | metrics)
    flagged_df = flag_contaminated(
        corpus.frame(spark, rows), benchmark(spark), TilingConfig(common_seed_items=3)
    )
    assert_rows_equal(flagged_df, expected)


def test_overlaps_report_offsets_of_reordered_passages(spark):
    rows = [
        {
            "doc_id": 1,
            "text": f"{corpus.make_topic_text('exam', 10, 30)} then {corpus.make_topic_text('exam', 15)}",
        }
    ]
    (overlap,) = find_benchmark_overlaps(
        corpus.frame(spark, rows), benchmark(spark, BENCHMARK_ITEMS[:2])
    ).collect()
    assert overlap == (1, 0, 40, 25, 0.625, [(0, 11, 15), (30, 0, 10)])


def test_empty_tables(spark):
    docs_df = corpus.frame(spark, corpus.make_rows_with_ids(TEXTS))
    assert flag_contaminated(docs_df, benchmark(spark, [])).where(
        "not contaminated"
    ).count() == len(TEXTS)
    assert flag_contaminated(corpus.frame(spark, []), benchmark(spark)).collect() == []
