"""Exact-duplicate queries over the pages in `crawl_docs`."""

from pyspark.sql import DataFrame, SparkSession

from pagesift.functions.urls import domain
from pagesift.operators.exact_copies import deduplicate_keep_first
from pagesift.plans import exact_reports
from pagesift.plans.deduplication import Deduplication
from pagesift.sources.tables import read_table


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each crawl on normalized text, keeping the first page by file name, URL and line ID."""
    survivors = deduplicate_keep_first(
        _build_deduplication(spark, data_dir).clean, carry=["text", "text_norm"]
    )
    with_domain = survivors.withColumn("domain", domain("url"))
    return with_domain.select(
        "line_id", "crawl_id", "source_file", "domain", "url", "text", "text_norm"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page that has an exact duplicate, with its group size and the line ID of the kept page."""
    return exact_reports.group_members(_build_deduplication(spark, data_dir))


def largest_exact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most duplicated texts per crawl, such as boilerplate pages, with sample files and URLs."""
    return exact_reports.largest_groups(_build_deduplication(spark, data_dir))


def exact_dedup_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each crawl's pages and characters before and after exact deduplication."""
    return exact_reports.counters(_build_deduplication(spark, data_dir))


def dense_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to the distinct pages of each crawl, in document order."""
    return exact_reports.doc_ids(_build_deduplication(spark, data_dir))


def duplicate_rate_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate each crawl's exact-duplicate rate, for sizing a run in advance."""
    return exact_reports.duplicate_rate_estimate(_build_deduplication(spark, data_dir))


def _build_deduplication(spark: SparkSession, data_dir: str) -> Deduplication:
    return Deduplication(read_table(spark, data_dir, "crawl_docs", spread_by="line_id"))
