"""Clean parsed documents: minimum length filtering, URL blocklisting and text normalisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    octet_length,
    when,
)

from pagesift.functions import urls
from pagesift.functions.text import cut, normalized
from pagesift.settings import Cleaning


def passes_filters(config: Cleaning = Cleaning()) -> Column:
    """Check that the reported `text_len` meets the minimum length and `url` is not blocked. Nulls do not pass."""
    return (col("text_len") >= config.min_chars) & ~urls.is_blocked(
        "url", config.blocked_words
    )


def with_filter_verdict(docs: DataFrame, config: Cleaning = Cleaning()) -> DataFrame:
    """Add `verdict`, the first filter a document fails, and `blocked_word`, the word that triggered a block."""
    verdict = (
        when(
            col("text_len").isNull() | (col("text_len") < config.min_chars), "too_short"
        )
        .when(col("url").isNull(), "no_url")
        .when(urls.is_blocked("url", config.blocked_words), "blocked")
        .otherwise("passed")
    )
    blocked_word = when(
        col("verdict") == "blocked", urls.blocked_word("url", config.blocked_words)
    )
    return docs.withColumn("verdict", verdict).withColumn("blocked_word", blocked_word)


def with_truncated_text(docs: DataFrame, config: Cleaning = Cleaning()) -> DataFrame:
    """Truncate `text` to the maximum stored length and recompute `text_len`."""
    return docs.withColumn("text", cut("text", config.max_chars)).withColumn(
        "text_len", length("text").cast("long")
    )


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a computed column and block predicate pushdown on it.

    Spark pushes a filter on a computed column below the projection, which evaluates the expression twice. It does
    not push such a filter through a generator, while filters on other columns still reach the scan.
    """
    return df.withColumn(name, explode(array(value)))


def with_text_norm(docs: DataFrame, config: Cleaning = Cleaning()) -> DataFrame:
    """Add `text_norm` and a `long_enough` flag indicating whether it meets the minimum length."""
    long_enough = coalesce(octet_length("text_norm") >= config.min_chars, lit(False))
    return with_pushdown_barrier(
        docs, "text_norm", normalized("text", config)
    ).withColumn("long_enough", long_enough)


def clean_docs(docs: DataFrame, config: Cleaning = Cleaning()) -> DataFrame:
    """Add `text_norm` and keep documents that pass the filters and still meet the minimum length once normalised."""
    return (
        with_text_norm(docs.where(passes_filters(config)), config)
        .where("long_enough")
        .drop("long_enough")
    )
