"""Test line deduplication against a pure-Python reference implementation."""

from collections import defaultdict

from pagesift.llm.line_dedup import drop_repeated_lines
from tests.llm import corpus
from tests.support import assert_rows_equal, get_executed_plan, plans_of_stored

MENU = "Home | Products | About | Contact"
TEXTS = [
    *corpus.EDGE_CASE_TEXTS,
    *(
        f"{MENU}\n{corpus.make_topic_text(f'page{i}', 8)}\n\nshort line\n \t{MENU.upper()}\r"
        for i in range(40)
    ),
    *[MENU] * 2,
    *["é" * 19 + "\n" + "é" * 20, "\N{HERB}" * 19, "\n\n"] * 3,
    *["only two documents hold this line\n" * 5] * 2,
    *(f"{prefix} accents keep their case in keys" for prefix in "ÉÉéé"),
    *(
        f"{prefix} no-break space is not trimmed"
        for prefix in ("", "", "\N{NO-BREAK SPACE}")
    ),
    *(f"é {word} in a line beyond ASCII" for word in ("mixed", "MIXED", "Mixed")),
    "\n".join([MENU, "x"] * 20_000),
]


def model(rows, min_docs=3, min_chars=20):
    def normalize(line):
        return corpus.lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for row in rows:
        for line in (row["text"] or "").split("\n"):
            if len(normalize(line)) >= min_chars and row["doc_id"] is not None:
                doc_ids_by_line[normalize(line)].add(row["doc_id"])
    canonical_ids = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= min_docs
    }
    for row in corpus.with_passthrough_columns(rows):
        lines = (row["text"] or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if row["doc_id"]
            in (None, canonical_ids.get(normalize(line), row["doc_id"]))
        ]
        counts = {"n_lines": len(lines), "n_dropped": len(lines) - len(kept_lines)}
        yield row | counts | {"text": row["text"] and "\n".join(kept_lines)}


def test_large_data_path_handles_edge_cases(spark, as_if_large):
    rows = corpus.with_null_and_duplicate_ids(
        corpus.make_rows_with_ids(TEXTS), f"first\n{MENU}"
    )
    assert_rows_equal(drop_repeated_lines(corpus.frame(spark, rows)), list(model(rows)))


def test_applies_custom_thresholds_without_python_udfs(spark):
    rows = corpus.make_rows_with_ids(TEXTS, seed=1)
    with plans_of_stored() as plans:
        result_df = drop_repeated_lines(
            corpus.frame(spark, rows), min_docs=2, min_chars=0
        )
    assert_rows_equal(result_df, list(model(rows, 2, 0)))
    assert plans and not any(
        marker in plan
        for plan in [*plans, get_executed_plan(result_df)]
        for marker in ("Python", "InArrow")
    )


def test_empty_input(spark):
    assert drop_repeated_lines(corpus.frame(spark, [])).collect() == []
