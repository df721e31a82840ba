"""Dashboard metrics for the warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    try_divide,
)

from pagesift.functions.estimates import distinct_sketch
from pagesift.functions.text import preview


def summary(docs: DataFrame) -> DataFrame:
    """Return one row with the number of documents, domains and crawl dates, and the mean text length."""
    return docs.agg(
        count("*").alias("total_docs"),
        count_distinct("domain").alias("unique_domains"),
        count_distinct("crawl_date").alias("crawl_dates"),
        avg("text_len").alias("avg_text_length"),
    )


def estimated_summary(docs: DataFrame) -> DataFrame:
    """Return the `summary` per crawl, plus a total row with a null `crawl_id`. Only the domain count is approximate.

    A single scan builds an HLL sketch per crawl and date. Merging the sketches avoids shuffling the domains.
    """
    daily = docs.groupBy("crawl_id", "crawl_date").agg(
        count("*").alias("docs"),
        distinct_sketch("domain").alias("domains"),
        F.sum(col("text_len").cast("double")).alias("chars"),
        count("text_len").alias("measured"),
    )
    metrics = [
        coalesce(F.sum("docs"), lit(0)).alias("total_docs"),
        coalesce(hll_sketch_estimate(hll_union_agg("domains")), lit(0)).alias(
            "unique_domains"
        ),
        count_distinct("crawl_date").alias("crawl_dates"),
        try_divide(F.sum("chars"), F.sum("measured")).alias("avg_text_length"),
    ]
    return (
        daily.groupBy("crawl_id")
        .agg(*metrics)
        .unionByName(daily.agg(*metrics), allowMissingColumns=True)
    )


def top_domains(docs: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top `limit` domains by document count, breaking ties alphabetically."""
    return (
        _count_docs_by(docs, "domain").orderBy(desc("doc_count"), "domain").limit(limit)
    )


def docs_over_time(docs: DataFrame) -> DataFrame:
    """Return the document count for each crawl date, in date order."""
    return _count_docs_by(docs, "crawl_date").orderBy("crawl_date")


def top_domain_docs(docs: DataFrame, days: int = 7) -> DataFrame:
    """Return the documents from the last `days` crawl dates that belong to the top domain of that period.

    The start date and the domain are collected first. Filtering on them as literals enables partition pruning by
    date and file skipping by domain.
    """
    latest_dates = (
        docs.select("crawl_date")
        .dropna()
        .distinct()
        .orderBy(desc("crawl_date"))
        .limit(days)
    )
    recent_docs = docs.where(
        col("crawl_date") >= lit(latest_dates.agg(F.min("crawl_date")).first()[0])
    )
    top_domain_names = [row.domain for row in top_domains(recent_docs, 1).collect()]
    return recent_docs.where(col("domain").isin(top_domain_names)).select(
        "crawl_date",
        "domain",
        "crawl_id",
        "doc_id",
        "url",
        "text_len",
        preview("text_norm").alias("preview"),
    )


def _count_docs_by(docs: DataFrame, column: str) -> DataFrame:
    return (
        docs.where(isnotnull(column)).groupBy(column).agg(count("*").alias("doc_count"))
    )
