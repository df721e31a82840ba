"""Test per-section token attribution against offsets from the `tokenizers` library."""

import random

import pyarrow as pa
import pytest

from pagesift.llm.token_counts import (
    BoundaryRule,
    count_section_tokens,
    concat_fields_with_sections,
    line_sections,
)
from tests.llm import corpus
from tests.support import assert_rows_equal

SECTIONS_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "gap": pa.int64(), "length": pa.int64()})
)
COLUMNS = [
    "section_index",
    "section",
    "char_start",
    "char_end",
    "n_tokens",
    "n_crossing",
    "token_share",
]


def expected_section_token_counts(
    tokenizer, text, sections, rule=BoundaryRule.LARGEST_OVERLAP
):
    text, section_end, rows = text or "", 0, []
    for index, section in enumerate(section or {} for section in sections or []):
        start = section_end + max(section.get("gap") or 0, 0)
        section_end = start + max(section.get("length") or 0, 0)
        span = min(start, len(text)), min(section_end, len(text))
        rows.append(dict(zip(COLUMNS, [index, section.get("name"), *span, 0, 0, 0])))

    offsets = tokenizer.encode(text, add_special_tokens=False).offsets
    n_unattributed = 0
    for start, end in offsets:
        overlaps = (
            (min(end, row["char_end"]) - max(start, row["char_start"]), row)
            for row in rows
        )
        matches = [(overlap, row) for overlap, row in overlaps if overlap > 0]
        for overlap, row in matches:
            row["n_crossing"] += overlap < end - start
            row["token_share"] += overlap / (end - start)
        if matches:
            match_by_rule = {
                "first": matches[0],
                "last": matches[-1],
                "largest_overlap": max(matches, key=lambda t: t[0]),
            }
            match_by_rule[rule][1]["n_tokens"] += 1
        n_unattributed += not matches
    totals = {"doc_tokens": len(offsets), "unattributed_tokens": n_unattributed}
    return [row | totals for row in rows or [dict.fromkeys(COLUMNS)]]


@pytest.mark.parametrize("rule", BoundaryRule)
def test_handles_edge_case_texts_and_sections(spark, codec, library, rule):
    rng = random.Random(2)

    def make_random_sections():
        gaps = [0, 0, 0, 3, None, -2]
        lengths = [0, 1, 1, 2, 3, 7, 7, None, -1]
        sections = [
            {"name": f"s{i}", "gap": rng.choice(gaps), "length": rng.choice(lengths)}
            for i in range(14)
        ]
        return rng.choice(
            [
                sections,
                sections,
                [*sections, None, {"name": None, "gap": 0, "length": 2**62}],
                [],
                None,
            ]
        )

    texts = (
        corpus.EDGE_CASE_TEXTS[:-1]
        + ["internationalization \N{HERB}\N{HERB} 漢字 é<|endoftext|> communications"]
        * 30
    )
    rows = [
        row | {"sections": make_random_sections()}
        for row in corpus.with_null_and_duplicate_ids(
            corpus.make_rows_with_ids(texts), "stray text"
        )
    ]
    expected = [
        row | counts
        for row in corpus.with_passthrough_columns(rows)
        for counts in expected_section_token_counts(
            library, row["text"], row["sections"], rule
        )
    ]
    docs_df = corpus.frame(spark, rows, sections=SECTIONS_TYPE)
    assert_rows_equal(
        count_section_tokens(docs_df, codec, "text", "sections", rule), expected
    )
    assert any(row["n_crossing"] for row in expected)


def test_fields_are_tokenized_after_concatenation(spark, codec):
    records_df = spark.createDataFrame(
        [("inter", None, "national news")], "prefix string, middle string, rest string"
    )
    counts_df = count_section_tokens(
        records_df,
        codec,
        *concat_fields_with_sections(records_df.columns, separator=""),
    )
    assert counts_df.select(
        "section", "n_tokens", "n_crossing", "doc_tokens"
    ).collect() == [
        ("prefix", 0, 1, 2),
        ("middle", 0, 0, 2),
        ("rest", 2, 1, 2),
    ]


def test_handles_many_lines_and_empty_input(spark, codec):
    docs_df = corpus.frame(spark, [{"doc_id": 1, "text": "a line\n" * 50_000}])
    counts_df = count_section_tokens(docs_df, codec, "text", line_sections("text"))
    assert sorted(counts_df.groupBy("section").sum("n_tokens").collect()) == [
        ("body", 149_997),
        ("lead", 3),
    ]
    assert (
        count_section_tokens(
            corpus.frame(spark, []), codec, "text", line_sections("text")
        ).collect()
        == []
    )
