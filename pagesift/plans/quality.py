"""Data quality checks run on final documents before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, length, lit, when

from pagesift.functions.crawl_time import crawl_date
from pagesift.functions.urls import domain, is_blocked
from pagesift.operators.exact_copies import CRAWL_DEDUP_KEY, with_digest
from pagesift.operators.per_crawl import collect_crawl_ids
from pagesift.operators.totals import sum_by_key, union_by_name
from pagesift.settings import Cleaning

QUALITY_CHECKS = (
    "repeated_ids",
    "shared_texts",
    "bad_text_len",
    "bad_norm_length",
    "blocked_urls",
    "bad_domain",
    "bad_date",
)
_PAGE_KEY = ("crawl_id", "source_file", "url")


def validate(docs: DataFrame, cleaning: Cleaning = Cleaning()) -> DataFrame:
    """Return each crawl's `row_count` and violation count per quality check. A valid crawl has no violations."""
    norm_length = length("text_norm")
    is_too_long = (
        lit(False) if cleaning.max_chars is None else norm_length > cleaning.max_chars
    )
    violations = {
        "bad_text_len": ~col("text_len").eqNullSafe(length("text")),
        "bad_norm_length": (norm_length < cleaning.min_chars) | is_too_long,
        "blocked_urls": is_blocked("url", cleaning.blocked_words),
        "bad_domain": ~col("domain").eqNullSafe(domain("url")),
        "bad_date": ~col("crawl_date").eqNullSafe(crawl_date("source_file")),
    }
    row_counts = docs.groupBy("crawl_id").agg(
        count("*").alias("row_count"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )
    duplicate_ids = docs.groupBy("crawl_id", "doc_id").agg(
        (count("*") - 1).alias("repeated_ids")
    )
    has_multiple_ids = (
        (F.min("doc_id") < F.max("doc_id")).cast("int").alias("shared_texts")
    )
    duplicate_texts = with_digest(docs).groupBy(*CRAWL_DEDUP_KEY).agg(has_multiple_ids)
    counts = sum_by_key(
        ["crawl_id"],
        row_counts,
        duplicate_ids.drop("doc_id"),
        duplicate_texts.drop("digest"),
    )
    return counts.select("crawl_id", "row_count", *QUALITY_CHECKS)


def find_rerun_changes(staged: DataFrame, published: DataFrame) -> DataFrame:
    """Return the pages added, dropped or changed by a rerun of a published crawl, ignoring IDs."""
    is_staged = col("crawl_id").isin(collect_crawl_ids(staged))
    is_rerun = col("crawl_id").isin(collect_crawl_ids(published.where(is_staged)))
    combined = union_by_name(
        with_digest(docs.where(is_rerun)).selectExpr(
            *_PAGE_KEY,
            "digest",
            f"{is_published} as before",
            f"{not is_published} as after",
        )
        for docs, is_published in ((published, True), (staged, False))
    )
    text_versions = combined.groupBy("digest", *_PAGE_KEY).agg(
        *(bool_or(side).alias(side) for side in ("before", "after"))
    )
    page_diffs = text_versions.groupBy(*_PAGE_KEY).agg(
        count_if("before").alias("published_texts"),
        count_if("after").alias("staged_texts"),
        bool_or(col("before") != col("after")).alias("differs"),
    )
    change_kind = (
        when(col("published_texts") == 0, "added")
        .when(col("staged_texts") == 0, "dropped")
        .otherwise("changed")
        .alias("change_kind")
    )
    return page_diffs.where("differs").select(
        *_PAGE_KEY, change_kind, "published_texts", "staged_texts"
    )
