"""Check queries with no SQL equivalent against brute-force reference implementations.

These queries parse archives, return approximate results or use implementation-defined hashing.
"""

import json
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import permutations

import pytest

from pagesift.queries import (
    cleaning,
    exact_copies,
    extract,
    near_copies,
    published,
    streams,
    warehouse,
)
from tests import brute_force
from tests.support import assert_rows_equal, rows_of, read_table_rows


@cache
def true_pairs(data_dir):
    return brute_force.pairs(read_table_rows(data_dir, "crawl_docs"))


@cache
def true_final_docs(data_dir):
    return brute_force.final_docs(read_table_rows(data_dir, "crawl_docs"))


def load_clean_shingle_sets(data_dir):
    clean_pages = brute_force.clean(read_table_rows(data_dir, "crawl_docs"))
    return {
        page["line_id"]: brute_force.shingles(page["text_norm"]) for page in clean_pages
    }


def find_subset_pairs(sets):
    return [
        (sub_id, super_id)
        for sub_id, super_id in permutations(sets, 2)
        if frozenset() < sets[sub_id] <= sets[super_id]
    ]


def test_parses_wet_records(spark, data_dir):
    assert_rows_equal(
        extract.wet_parse_records(spark, data_dir),
        brute_force.records(read_table_rows(data_dir, "wet_files")),
    )


@pytest.mark.parametrize("query", [extract.wet_to_jsonl, streams.stream_wet_extract])
def test_extracts_wet_documents(spark, data_dir, query):
    assert_rows_equal(
        query(spark, data_dir),
        brute_force.extract_archive_docs(read_table_rows(data_dir, "wet_files")),
    )


@pytest.mark.parametrize("limit", [2, 1000])
def test_wet_sample_per_file(spark, data_dir, limit):
    expected = []
    for file in read_table_rows(data_dir, "wet_files"):
        sampled_docs = brute_force.extract_archive_docs([file])[:limit]
        records_seen = (
            sampled_docs[-1]["record_no"]
            if len(sampled_docs) == limit
            else len(brute_force.records([file]))
        )
        counts = {"docs_written": len(sampled_docs), "records_seen": records_seen}
        expected += [
            doc | counts | {"sample_no": sample_no}
            for sample_no, doc in enumerate(sampled_docs, start=1)
        ]
    assert_rows_equal(extract.wet_sample_per_file(spark, data_dir, limit), expected)


def test_wet_file_inventory(spark, data_dir):
    expected, file_counts = [], Counter()
    for file in sorted(
        read_table_rows(data_dir, "wet_files"), key=lambda file: file["source_file"]
    ):
        row = defaultdict(lambda: None, file, status="ignored")
        if file["source_file"].endswith(".warc.wet.gz"):
            file_counts[file["crawl_id"]] += 1
            row.update(status="unreadable", file_no=file_counts[file["crawl_id"]])
        if (content := brute_force.gunzip(file)) is not None:
            text = brute_force.decode(content)
            row.update(
                status="ok",
                raw_bytes=len(content),
                dropped_bytes=len(content)
                - len(content.decode(errors="ignore").encode()),
                char_count=len(text),
                record_count=sum(
                    line.startswith("WARC/1.0") for line in text.split("\n")
                ),
            )
        expected.append(row)
    assert_rows_equal(extract.wet_file_inventory(spark, data_dir), expected)


def test_read_jsonl_docs_parses_and_validates_lines(spark, sample_dir):
    expected = []
    for line in read_table_rows(sample_dir, "jsonl_lines"):
        if line["json_line"].strip():
            try:
                doc = json.loads(line["json_line"])
                is_valid = not isinstance(doc.get("text_len"), str)
            except ValueError:
                is_valid = False
            expected.append(
                defaultdict(
                    lambda: None, (doc if is_valid else {}) | line, is_valid=is_valid
                )
            )
    assert {row["is_valid"] for row in expected} == {True, False}
    assert_rows_equal(extract.read_jsonl_docs(spark, sample_dir), expected)


def test_streaming_dedup_matches_brute_force(spark, data_dir):
    assert_rows_equal(
        streams.stream_exact_dedup(spark, data_dir),
        brute_force.survivors(read_table_rows(data_dir, "crawl_docs")),
    )
    assert_rows_equal(
        streams.stream_near_dedup(spark, data_dir), true_final_docs(data_dir)
    )


def test_minhash_search_has_high_recall_and_no_false_positives(spark, data_dir):
    expected = {
        (a["crawl_id"], a["line_id"], b["line_id"], float(score))
        for a, b, score in true_pairs(data_dir)
    }
    actual = [
        tuple(row)
        for row in near_copies.near_dup_pairs_approx(spark, data_dir).collect()
    ]
    assert len(actual) == len(set(actual)) >= 0.99 * len(expected)
    assert set(actual) <= expected


def test_hashed_feature_pairs_approximate_ground_truth(spark, data_dir):
    shingle_sets = load_clean_shingle_sets(data_dir)
    positions = {
        row.line_id: frozenset(row.positions)
        for row in cleaning.hashed_features(spark, data_dir).collect()
    }
    actual = {
        (a, b): score
        for _, a, b, score in near_copies.near_dup_pairs_hashed(
            spark, data_dir
        ).collect()
    }
    for (a, b), score in actual.items():
        assert score == float(brute_force.jaccard(positions[a], positions[b])) > 0.75
        assert score == pytest.approx(
            brute_force.jaccard(shingle_sets[a], shingle_sets[b]), abs=0.04
        )
    expected = {(a["line_id"], b["line_id"]) for a, b, _ in true_pairs(data_dir)}
    assert len(expected & actual.keys()) >= 0.97 * len(expected)


def test_near_matches_in_warehouse(spark, data_dir):
    warehouse_docs = [
        (doc, brute_force.shingles(doc["text_norm"]))
        for doc in read_table_rows(data_dir, "published_docs")
    ]
    expected = {}
    for page in brute_force.survivors(read_table_rows(data_dir, "crawl_docs")):
        page_shingles = brute_force.shingles(page["text_norm"])
        for doc, doc_shingles in warehouse_docs:
            if (score := brute_force.jaccard(page_shingles, doc_shingles)) > Fraction(
                3, 4
            ):
                key = page["line_id"], doc["crawl_id"], doc["doc_id"]
                expected[key] = max(expected.get(key, 0), float(score))
    actual = [
        (row[:3], row[3])
        for row in warehouse.near_matches_in_warehouse(spark, data_dir).collect()
    ]
    assert len(actual) == len(set(actual)) >= 0.99 * len(expected) > 0
    assert set(actual) <= expected.items()


def test_hashed_features(spark, data_dir):
    shingle_sets = {
        line_id: shingles
        for line_id, shingles in load_clean_shingle_sets(data_dir).items()
        if shingles
    }
    rows = {
        row.line_id: row for row in cleaning.hashed_features(spark, data_dir).collect()
    }
    assert rows.keys() == shingle_sets.keys()
    for line_id, (_, shingle_count, positions) in rows.items():
        assert shingle_count == len(shingle_sets[line_id])
        assert (
            positions == sorted(set(positions))
            and 0 <= positions[0]
            and positions[-1] < 65_536
        )
        assert 0.97 * shingle_count - 4 <= len(positions) <= shingle_count
    assert all(
        set(rows[sub_id].positions) <= set(rows[super_id].positions)
        for sub_id, super_id in find_subset_pairs(shingle_sets)
    )
    bin_counts = Counter(
        position // 8192
        for position in {value for row in rows.values() for value in row.positions}
    )
    assert len(bin_counts) == 8 and max(bin_counts.values()) < 1.3 * min(
        bin_counts.values()
    )


def test_minhash_signatures(spark, data_dir):
    shingle_sets = load_clean_shingle_sets(data_dir)
    rows = cleaning.minhash_signatures(spark, data_dir).collect()
    assert {row.line_id: row.shingle_count for row in rows} == {
        key: len(value) for key, value in shingle_sets.items()
    }
    assert all(
        (row.minhash_signature_json is None) == (row.shingle_count == 0) for row in rows
    )
    signatures = {
        row.line_id: json.loads(row.minhash_signature_json or "null") for row in rows
    }
    for sub_id, super_id in find_subset_pairs(shingle_sets):
        assert all(
            super_hash <= sub_hash
            for sub_hash, super_hash in zip(
                signatures[sub_id], signatures[super_id], strict=True
            )
        )


def test_minhash_recall_report(spark, data_dir):
    signatures = {
        row[0]: json.loads(row[2] or "[]")
        for row in cleaning.minhash_signatures(spark, data_dir).collect()
    }
    true_counts, found_counts = Counter(), Counter()
    for a, b, _ in true_pairs(data_dir):
        true_counts[a["crawl_id"]] += 1
        found_counts[a["crawl_id"]] += any(
            x == y for x, y in zip(signatures[a["line_id"]], signatures[b["line_id"]])
        )
    expected = [
        {
            "crawl_id": crawl,
            "true_pairs": count,
            "found_pairs": found_counts[crawl],
            "recall": found_counts[crawl] / count,
        }
        for crawl, count in true_counts.items()
    ]
    assert_rows_equal(near_copies.minhash_recall_report(spark, data_dir), expected)
    assert all(
        count - found_counts[crawl] <= max(3, 0.03 * count)
        for crawl, count in true_counts.items()
    )


def test_grid_search_selects_cheapest_setting_meeting_recall_target(spark, data_dir):
    true_counts = Counter(a["crawl_id"] for a, _, _ in true_pairs(data_dir))
    deduped_pages = brute_force.survivors(read_table_rows(data_dir, "crawl_docs"))
    shingled_doc_counts = Counter(
        page["crawl_id"]
        for page in deduped_pages
        if brute_force.shingles(page["text_norm"])
    )
    rows = near_copies.minhash_setting_search(spark, data_dir).collect()
    assert Counter(row.crawl_id for row in rows) == dict.fromkeys(
        shingled_doc_counts, 24
    )
    for row in rows:
        assert row.found_pairs <= row.true_pairs == true_counts[row.crawl_id]
        assert row.bucket_rows == shingled_doc_counts[row.crawl_id] * row.num_tables
        assert row.false_candidates >= 0
        assert (
            row.found_pairs
            <= row.candidate_pairs - row.false_candidates
            <= row.found_pairs * row.num_tables
        )
    for crawl in shingled_doc_counts:
        min_cost = min(
            row.cost for row in rows if row.crawl_id == crawl and row.recall >= 0.98
        )
        assert [
            row.cost for row in rows if row.crawl_id == crawl and row.is_chosen
        ] == [min_cost]


def test_run_report_sections_match_brute_force(spark, data_dir):
    sections = defaultdict(list)
    for row in sorted(
        rows_of(near_copies.transform_run_report(spark, data_dir)),
        key=lambda row: row["item_no"],
    ):
        sections[row["crawl_id"], row["section"]].append(row)
    assert all(
        [row["item_no"] for row in rows] == list(range(1, len(rows) + 1))
        for rows in sections.values()
    )

    pages = read_table_rows(data_dir, "crawl_docs")
    for crawl in {page["crawl_id"] for page in pages}:

        def get_column(section, name, crawl=crawl):
            return [row[name] for row in sections[crawl, section]]

        crawl_pages = [page for page in pages if page["crawl_id"] == crawl]
        pairs = sorted(
            (pair for pair in true_pairs(data_dir) if pair[0]["crawl_id"] == crawl),
            key=lambda p: p[2],
        )
        removed = {
            b["line_id"]: (float(score), brute_force.domain(b["url"]))
            for _, b, score in pairs
        }
        text_counts = Counter(
            page["text_norm"] for page in brute_force.clean(crawl_pages)
        )
        domain_counts = Counter(domain for _, domain in removed.values())
        stage_counts = dict(
            zip(get_column("stages", "item"), get_column("stages", "count"))
        )

        assert (stage_counts["input_rows"], stage_counts["near_pairs"]) == (
            len(crawl_pages),
            len(pairs),
        )
        assert stage_counts["kept_docs"] == len(text_counts) - len(removed)
        assert set(get_column("files", "item")) == {
            page["source_file"] for page in crawl_pages
        }
        assert sum(get_column("files", "count")) == stage_counts["passed_rows"]
        assert get_column("largest_groups", "count") == [
            count for _, count in text_counts.most_common(10) if count > 1
        ]
        assert get_column("closest_pairs", "similarity") == [
            float(score) for _, _, score in pairs[::-1][:50]
        ]
        assert (
            get_column("removed_docs", "similarity")
            == sorted(score for score, _ in removed.values())[::-1][:20]
        )
        assert sum(get_column("similarity_bands", "count")) == len(pairs)
        assert get_column("removed_domains", "count") == [
            count for _, count in domain_counts.most_common(20)
        ]


def test_duplicate_rate_estimate(spark, data_dir):
    texts_by_crawl = defaultdict(list)
    for page in brute_force.clean(read_table_rows(data_dir, "crawl_docs")):
        texts_by_crawl[page["crawl_id"]].append(page["text_norm"])
    rows = exact_copies.duplicate_rate_estimate(spark, data_dir).collect()
    assert {row.crawl_id: row.clean_docs for row in rows} == {
        crawl: len(texts) for crawl, texts in texts_by_crawl.items()
    }
    for row in rows:
        assert row.distinct_texts == pytest.approx(
            len(set(texts_by_crawl[row.crawl_id])), rel=0.02
        )
        assert row.duplicate_share == 1 - row.distinct_texts / row.clean_docs


def test_dashboard_summary_approx(spark, data_dir):
    docs = read_table_rows(data_dir, "published_docs")
    rows = published.dashboard_summary_approx(spark, data_dir).collect()
    assert Counter(row.crawl_id for row in rows) == dict.fromkeys(
        [None, *(doc["crawl_id"] for doc in docs)], 1
    )
    for row in rows:
        group_docs = [doc for doc in docs if row.crawl_id in (None, doc["crawl_id"])]
        lengths = [doc["text_len"] for doc in group_docs if doc["text_len"] is not None]
        assert (row.total_docs, row.crawl_dates) == (
            len(group_docs),
            len({doc["crawl_date"] for doc in group_docs} - {None}),
        )
        assert row.avg_text_length == pytest.approx(sum(lengths) / len(lengths))
        assert row.unique_domains == pytest.approx(
            len({doc["domain"] for doc in group_docs} - {None}), rel=0.02
        )
