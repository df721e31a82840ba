"""Near-duplicate reports. Pair counts are aggregated within tasks, without materializing a row per pair."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_distinct, desc, lit

from pagesift.functions.shingles import has_shingles
from pagesift.functions.text import preview
from pagesift.functions.urls import domain
from pagesift.operators.cleaning import passes_filters
from pagesift.operators.exact_copies import (
    DOC_ORDER,
    deduplicate_keep_first,
    join_to_survivors,
)
from pagesift.operators.graph import connected_components
from pagesift.operators.skew import top_n_per_group
from pagesift.operators.totals import sum_by_key
from pagesift.plans.deduplication import MATCH_PREFERENCE, Deduplication
from pagesift.storage.scratch import MaterializedFrame, store

# Similarity bands and their lower bounds. The lowest band includes every pair below the second band.
LOWEST_BAND = "0.75-0.85"
HIGHER_BANDS = {
    "0.85-0.90": Fraction("0.85"),
    "0.90-0.95": Fraction("0.90"),
    "0.95-1.00": Fraction("0.95"),
}


def pairs(
    dedup: Deduplication, later_ids: MaterializedFrame | None = None
) -> DataFrame:
    """Return matching pairs with sources and previews, optionally only those whose later document is in `later_ids`."""
    matches = dedup.search.pairs(
        [domain("url").alias("domain"), preview("text_norm").alias("preview")],
        later_ids,
    )
    return matches.select(
        "crawl_id",
        *(
            f"{name}_{side}"
            for name in ("line_id", "source_file", "domain", "url")
            for side in "ab"
        ),
        (1 - col("jaccard_similarity")).alias("jaccard_distance"),
        "jaccard_similarity",
        "preview_a",
        "preview_b",
    )


def closest_pairs(dedup: Deduplication, limit: int = 50) -> DataFrame:
    """Return the `limit` most similar `pairs` per crawl, ranked in `pair_rank` with ties broken by ascending `url_a`.

    A top pair's later document must rank in the top `limit` by best match, so only those documents' pairs are built.
    """
    order_by = [
        desc("jaccard_similarity"),
        "url_a",
        "source_file_a",
        "line_id_a",
        "line_id_b",
    ]
    top_matches = top_n_per_group(
        dedup.best_matches.frame, ["crawl_id"], order_by, limit
    )
    later_ids = store(top_matches.select(col("line_id_b").alias("line_id")))
    return top_n_per_group(
        pairs(dedup, later_ids), ["crawl_id"], order_by, limit, "pair_rank"
    )


def removed_docs(dedup: Deduplication) -> DataFrame:
    """Return each removed document with a preview and its most similar earlier match, which may also be removed."""
    return dedup.search.best_matches(
        MATCH_PREFERENCE, [preview("text_norm").alias("preview")]
    ).selectExpr(
        "line_id_b as removed_line_id",
        "crawl_id",
        "jaccard_similarity",
        "source_file_a as kept_source_file",
        "url_a as kept_url",
        "source_file_b as removed_source_file",
        "url_b as removed_url",
        "preview_b as removed_preview",
    )


def count_removed_by_domain(removed: DataFrame, url_col: str = "url") -> DataFrame:
    """Count `removed_docs` per crawl and `removed_domain`."""
    return removed.groupBy("crawl_id", domain(url_col).alias("removed_domain")).agg(
        count("*").alias("removed_docs")
    )


def count_pairs_by_doc_and_band(dedup: Deduplication) -> DataFrame:
    """Count `pairs` and `same_domain_pairs` per removed document and band, as input to the next three reports."""
    return dedup.search.pair_counts(
        [*HIGHER_BANDS.values()], True, {"same_domain": array(domain("url"))}
    )


def similarity_bands(pair_counts: DataFrame) -> DataFrame:
    """Return the `pair_count` per crawl and `similarity_band`, omitting empty bands."""
    band = lit([LOWEST_BAND, *HIGHER_BANDS])[col("level")]
    return pair_counts.groupBy("crawl_id", band.alias("similarity_band")).agg(
        F.sum("pairs").alias("pair_count")
    )


def cross_domain_pairs(dedup: Deduplication, pair_counts: DataFrame) -> DataFrame:
    """Count total and cross-domain pairs per crawl."""
    counts = pair_counts.selectExpr(
        "crawl_id",
        "pairs as pair_count",
        "pairs - same_domain_pairs as cross_domain_pairs",
    )
    return sum_by_key(["crawl_id"], counts, dedup.docs.select("crawl_id"))


def compute_stage_counters(dedup: Deduplication, pair_counts: DataFrame) -> DataFrame:
    """Count the documents that pass each pipeline stage, per crawl."""
    counts = sum_by_key(
        ["crawl_id"],
        dedup.docs.select(
            "crawl_id",
            _int_flag(True, "input_rows"),
            _int_flag(passes_filters(dedup.cleaning), "passed_rows"),
        ),
        dedup.survivors.frame.select(
            "crawl_id",
            col("copies").alias("clean_rows"),
            _int_flag(col("copies") > 1, "exact_groups"),
            _int_flag(True, "survivors"),
            _int_flag(
                has_shingles("text_norm", dedup.similarity.ngram_size), "shingled_docs"
            ),
        ),
        pair_counts.groupBy("crawl_id").agg(
            F.sum("pairs").alias("near_pairs"),
            count_distinct("line_id_b").alias("near_removed"),
        ),
    )
    return counts.withColumn("kept_docs", col("survivors") - col("near_removed"))


def compute_domain_duplication(dedup: Deduplication) -> DataFrame:
    """Count the clean documents that are exact duplicates, near duplicates or kept, per crawl and domain."""
    stages = {
        "clean_docs": dedup.clean,
        "survivors": dedup.survivors.frame,
        "near_removed": dedup.removed(),
    }
    domain_col = domain("url").alias("domain")
    stage_flags = [
        docs.select("crawl_id", domain_col, _int_flag(True, name))
        for name, docs in stages.items()
    ]
    return sum_by_key(["crawl_id", "domain"], *stage_flags).selectExpr(
        "crawl_id",
        "domain",
        "clean_docs",
        "clean_docs - survivors as exact_removed",
        "near_removed",
        "survivors - near_removed as kept_docs",
        "1 - (survivors - near_removed) / clean_docs as duplicate_share",
    )


def find_near_dup_families(dedup: Deduplication) -> DataFrame:
    """Group matching survivors into connected components, using the first member's `line_id` as `family_id`."""
    edges = store(dedup.search.links()).frame
    components = connected_components(edges, "line_id", "linked_to").select(
        "root", line_id="node"
    )
    match_counts = edges.groupBy("line_id").agg(F.sum("matches").alias("match_count"))
    nodes = match_counts.join(
        dedup.survivors.select("crawl_id", *DOC_ORDER).for_join(), "line_id"
    )
    members = nodes.join(components.for_join(), "line_id", "left").withColumn(
        "root", coalesce("root", "line_id")
    )
    members = store(members).frame

    families = store(
        deduplicate_keep_first(members, keys=["root"]).selectExpr(
            "root", "copies", "line_id as family_id"
        )
    )
    with_family = join_to_survivors(members, families, ["root"], "line_id")
    return with_family.selectExpr(
        "line_id", "crawl_id", "family_id", "copies as family_size", "match_count"
    )


def _int_flag(condition: Column | bool, name: str) -> Column:
    return lit(condition).cast("int").alias(name)
