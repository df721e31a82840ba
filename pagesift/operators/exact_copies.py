"""Exact deduplication of documents with identical normalised text."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, struct

from pagesift.functions.text import digest
from pagesift.operators.skew import lookup
from pagesift.storage.scratch import MaterializedFrame, disable_broadcast

# Sort order of documents within a crawl. Strings compare by code point, and nulls sort first.
DOC_ORDER = ("source_file", "url", "line_id")
CRAWL_DEDUP_KEY = ("digest", "crawl_id")
_MAX_PUSHDOWN_KEYS = 100


def with_digest(docs: DataFrame) -> DataFrame:
    """Add `digest`, a compact hash key for `text_norm`."""
    return docs.withColumn("digest", digest("text_norm"))


def deduplicate_keep_first(
    docs: DataFrame,
    keys: Sequence[str] = CRAWL_DEDUP_KEY,
    order_by: Sequence[str] = DOC_ORDER,
    carry: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by` and adding the group size as `copies`.

    Only the `keys`, `order_by` and `carry` columns are shuffled and returned, along with any `aggregates`. Duplicates
    are combined map-side, so even a heavily duplicated text shuffles only one row per task.
    """
    first_row = F.min(struct(*order_by, *carry)).alias("_first")
    aggregated_df = docs.groupBy(*keys).agg(
        first_row, count("*").alias("copies"), *aggregates
    )
    return aggregated_df.select("*", "_first.*").drop("_first")


def join_to_survivors(
    docs: DataFrame,
    survivors: MaterializedFrame,
    keys: Sequence[str],
    salt_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join each document to its duplicate group's row in `survivors`, using `copies` to detect skewed keys."""
    key_sizes = survivors.select(*keys, count="copies").frame
    return lookup(docs, survivors, keys, salt_column, how, key_sizes=key_sizes)


def push_down_key_filter(
    df: DataFrame, lookup_keys: MaterializedFrame, key: str
) -> DataFrame:
    """Filter `df` to the `key` values in `lookup_keys` if there are only a few; otherwise return it unchanged.

    The keys are pushed down to the scan as equality predicates, so files sorted by `key` can skip almost all pages.
    """
    if lookup_keys.rows > _MAX_PUSHDOWN_KEYS:
        return df
    predicates = (
        col(key) == lit(value) for (value,) in lookup_keys.frame.select(key).collect()
    )
    return df.where(reduce(or_, predicates, lit(False)))


def filter_new_records(
    batch: MaterializedFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch`, which has one row per key, whose key is not in `existing_df`.

    A small batch first filters the large table with a semi-join, so that table is scanned but not shuffled. The
    matched keys are a subset of the batch's keys, so they can be broadcast too.
    """
    keys = list(keys)
    existing_df = existing_df.select(*keys)
    batch_keys = batch.select(*keys)
    if not batch_keys.is_small:
        return batch.frame.join(
            disable_broadcast(existing_df.distinct()), keys, "left_anti"
        )
    matched_keys = (
        push_down_key_filter(existing_df, batch_keys, keys[0])
        .join(batch_keys.for_join(), keys, "left_semi")
        .distinct()
    )
    return batch.frame.join(broadcast(matched_keys), keys, "left_anti")
