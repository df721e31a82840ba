"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from pagesift.queries import cleaning, exact_copies, near_copies, published, warehouse
from tests.support import get_executed_plan, plans_of_stored, session_settings


@pytest.fixture(autouse=True)
def whole_plans(spark):
    truncation_limits = {
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.debug.maxToStringFields": "200",
    }
    with session_settings(spark, truncation_limits):
        yield


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (cleaning.extract_domains, {"line_id", "url"}),
        (cleaning.docs_per_source_file, {"crawl_id", "source_file", "url", "text_len"}),
        (published.dashboard_top_domains, {"domain"}),
        (published.dashboard_summary, {"domain", "crawl_date", "text_len"}),
    ],
)
def test_scan_prunes_unused_columns(spark, sample_dir, query, columns):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", get_executed_plan(query(spark, sample_dir))
    )
    assert set(re.findall(r"(\w+):", schema)) == columns


def test_cleaning_pushes_down_filter_and_normalises_once(spark, sample_dir):
    plan = get_executed_plan(exact_copies.exact_dedup(spark, sample_dir))
    assert "GreaterThanOrEqual(text_len,200)" in plan
    assert plan.count("regexp_replace") == 1
    assert "partial_min" in plan and "Python" not in plan


def test_tokens_are_computed_once(spark, sample_dir):
    for query in (
        cleaning.shingle_sets,
        cleaning.hashed_features,
        cleaning.minhash_signatures,
    ):
        assert (
            get_executed_plan(query(spark, sample_dir)).count("regexp_extract_all") == 1
        )


@pytest.mark.parametrize(
    "query",
    [
        cleaning.first_docs_per_file,
        exact_copies.dense_doc_ids,
        exact_copies.exact_duplicate_groups,
        near_copies.near_dedup_kept,
        near_copies.similarity_bands,
        published.crawl_overlap,
        warehouse.validate_staged_docs,
    ],
)
def test_plans_avoid_single_partition_shuffles_and_cross_joins(
    spark, sample_dir, as_if_large, query
):
    with plans_of_stored() as plans:
        plans.append(get_executed_plan(query(spark, sample_dir)))
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|BatchEvalPython", "\n".join(plans)
    )
    assert "FileScan parquet" in plans[0]
