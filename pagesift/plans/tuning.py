"""Metrics for tuning the distance threshold and the MinHash LSH parameters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    least,
    lit,
    posexplode,
    row_number,
    try_divide,
)

from pagesift.functions.estimates import count_pairs
from pagesift.functions.shingles import (
    dedupe_by_feature_index,
    parse_signature,
    shingle_hashes,
)
from pagesift.operators.buckets import minhash_buckets, minhash_signature
from pagesift.operators.near_copies import NearCopySearch
from pagesift.operators.totals import sum_by_key
from pagesift.plans.deduplication import Deduplication
from pagesift.settings import MinHashTables
from pagesift.storage.scratch import store


def sweep_thresholds(
    dedup: Deduplication, threshold_percents: Sequence[int] = range(5, 45, 5)
) -> DataFrame:
    """Count pairs, removed and kept documents per crawl and distance threshold, using one search at the largest."""
    thresholds_desc = sorted(set(threshold_percents), reverse=True)
    thresholds_col = lit(thresholds_desc)
    search = NearCopySearch(
        dedup.survivors,
        replace(dedup.similarity, max_distance=thresholds_desc[0] / 100),
    )
    pair_counts = search.pair_counts(
        [1 - Fraction(percent, 100) for percent in thresholds_desc[1:]]
    )

    thresholds_met = explode(F.slice(thresholds_col, 1, col("level").cast("int") + 1))
    removed_counts = (
        pair_counts.withColumn("limit_percent", thresholds_met)
        .groupBy("crawl_id", "limit_percent")
        .agg(
            F.sum("pairs").alias("pair_count"),
            count_distinct("line_id_b").alias("removed_docs"),
        )
    )
    survivor_counts = (
        dedup.survivors.frame.groupBy("crawl_id")
        .count()
        .withColumn("limit_percent", explode(thresholds_col))
    )
    counts = sum_by_key(["crawl_id", "limit_percent"], removed_counts, survivor_counts)
    return counts.withColumn("kept_docs", col("count") - col("removed_docs")).drop(
        "count"
    )


def compute_signature_recall(dedup: Deduplication) -> DataFrame:
    """Compute the fraction of true pairs per crawl whose stored signatures match in at least one position."""
    signature = minhash_signature(
        shingle_hashes("text_norm", dedup.similarity.ngram_size)
    )
    search = NearCopySearch(dedup.survivors, replace(dedup.similarity, minhash=None))
    counts = (
        search.pair_counts(compare={"found": signature})
        .groupBy("crawl_id")
        .agg(
            F.sum("pairs").alias("true_pairs"),
            F.sum("found_pairs").alias("found_pairs"),
        )
    )
    return counts.withColumn("recall", col("found_pairs") / col("true_pairs"))


def compute_signature_bucket_load(final_docs: DataFrame) -> DataFrame:
    """Compute the bucket count, largest bucket size and candidate pair count per crawl and signature position."""
    positions = posexplode(parse_signature("minhash_signature_json")).alias(
        "table_no", "bucket"
    )
    bucket_entries = final_docs.select("crawl_id", "doc_id", positions)
    bucket_sizes = bucket_entries.groupBy("crawl_id", "table_no", "bucket").agg(
        count_distinct("doc_id").alias("docs")
    )
    return bucket_sizes.groupBy("crawl_id", "table_no").agg(
        count("*").alias("bucket_count"),
        F.max("docs").alias("largest_bucket"),
        F.sum(count_pairs(col("docs"))).alias("candidate_pairs"),
    )


def grid_search_minhash_settings(
    dedup: Deduplication,
    num_tables: Sequence[int] = (2, 4, 10, 20),
    hashes_per_table: Sequence[int] = (1, 4),
    num_features: Sequence[int] = (1 << 12, 1 << 16, 1 << 20),
    min_recall: float = 0.98,
) -> DataFrame:
    """Evaluate every parameter combination on each crawl, using the exact search as ground truth.

    `found_pairs` counts the true pairs that share a bucket. `candidate_pairs` is derived from bucket sizes and counts
    a pair once for each table in which it shares a bucket. `false_candidates` counts candidates that do not match.
    `cost` is the number of rows to process: the candidates plus the `bucket_rows` to shuffle.
    `is_chosen` marks the cheapest setting that reaches `min_recall`, or the one with the best recall if none does.
    """
    max_tables = max(num_tables)
    hash_configs = list(product(num_features, hashes_per_table))
    key_cols = {
        f"keys_{config_idx}": minhash_buckets(
            dedupe_by_feature_index(col("hashes"), features),
            MinHashTables(max_tables, hashes),
        )
        for config_idx, (features, hashes) in enumerate(hash_configs)
    }
    hashed = dedup.survivors.frame.withColumn(
        "hashes", shingle_hashes("text_norm", dedup.similarity.ngram_size)
    )
    docs = store(hashed.withColumns(key_cols).drop("hashes"))
    # Settings with fewer tables reuse a prefix of the bucket keys computed for `max_tables`.
    param_grid = {
        f"setting_{config_idx}_{table_count}": (config_idx, table_count)
        for config_idx in range(len(hash_configs))
        for table_count in num_tables
    }

    compare_cols = {
        name: F.slice(f"keys_{config_idx}", 1, table_count)
        for name, (config_idx, table_count) in param_grid.items()
    }
    pair_counts = NearCopySearch(
        docs, replace(dedup.similarity, minhash=None)
    ).pair_counts(compare=compare_cols)
    stack_args = ", ".join(
        f"{config_idx}, {table_count}, {name}_pairs, {name}_positions"
        for name, (config_idx, table_count) in param_grid.items()
    )
    recall_counts = pair_counts.selectExpr(
        "crawl_id",
        "pairs as true_pairs",
        f"stack({len(param_grid)}, {stack_args}) as (hashing, num_tables, found_pairs, true_candidates)",
    )

    bucket_entries = docs.frame.select(
        "crawl_id", posexplode(concat(*key_cols)).alias("position", "bucket")
    )
    table_stats = (
        bucket_entries.groupBy("position", "bucket", "crawl_id")
        .count()
        .groupBy("crawl_id", "position")
        .agg(
            F.sum("count").alias("bucket_rows"),
            F.sum(count_pairs(col("count"))).alias("candidate_pairs"),
        )
    )
    num_tables_col = explode(
        F.filter(
            lit(list(num_tables)),
            lambda table_count: table_count > col("position") % max_tables,
        )
    )
    cost_counts = table_stats.withColumn(
        "hashing", expr(f"int(position div {max_tables})")
    ).withColumn("num_tables", num_tables_col)

    metrics = sum_by_key(
        ["crawl_id", "hashing", "num_tables"],
        recall_counts,
        cost_counts.drop("position"),
    ).select(
        "crawl_id",
        "num_tables",
        lit([hashes for _, hashes in hash_configs])[col("hashing")].alias(
            "hashes_per_table"
        ),
        lit([features for features, _ in hash_configs])[col("hashing")].alias(
            "num_features"
        ),
        "true_pairs",
        "found_pairs",
        coalesce(try_divide("found_pairs", "true_pairs"), lit(1.0)).alias("recall"),
        "candidate_pairs",
        (col("candidate_pairs") - col("true_candidates")).alias("false_candidates"),
        "bucket_rows",
        (col("bucket_rows") + col("candidate_pairs")).alias("cost"),
    )
    order_by = [
        -least("recall", lit(min_recall)),
        "cost",
        "num_tables",
        "hashes_per_table",
        "num_features",
    ]
    return metrics.withColumn(
        "is_chosen",
        row_number().over(Window.partitionBy("crawl_id").orderBy(*order_by)) == 1,
    )
