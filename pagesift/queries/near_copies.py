"""Near-duplicate queries over the pages in `crawl_docs`. Searches find every matching pair unless noted otherwise.

Like the transform, all queries compare normalized text truncated to 4,000 characters.
"""

from pyspark.sql import DataFrame, SparkSession

from pagesift.functions.urls import domain
from pagesift.plans import near_reports, tuning
from pagesift.plans.deduplication import Deduplication, deduplicate_corpus
from pagesift.plans.run_report import run_report
from pagesift.settings import (
    NUM_HASH_FEATURES,
    MINHASH_SIMILARITY,
    SIGNATURE_LENGTH,
    MinHashTables,
    Similarity,
)
from pagesift.sources.tables import read_table

_PAIR_KEY = ("crawl_id", "line_id_a", "line_id_b")


def near_dup_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all near-duplicate pairs within each crawl, with similarity scores and previews."""
    return near_reports.pairs(_build_deduplication(spark, data_dir))


def near_dup_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with the cheaper MinHash LSH search, which misses at most 1 in 2,000 on average."""
    return (
        _build_deduplication(spark, data_dir, MINHASH_SIMILARITY)
        .search.pairs()
        .select(*_PAIR_KEY, "jaccard_similarity")
    )


def near_dup_pairs_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with the classic MinHash LSH setup: similarity over 65,536 hashed features, four one-hash tables."""
    similarity = Similarity(
        num_features=NUM_HASH_FEATURES, minhash=MinHashTables(SIGNATURE_LENGTH, 1)
    )
    return (
        _build_deduplication(spark, data_dir, similarity)
        .search.pairs()
        .select(*_PAIR_KEY, "jaccard_similarity")
    )


def near_dup_pairs_trigram(
    spark: SparkSession, data_dir: str, ngram_size: int = 3, max_distance: float = 0.4
) -> DataFrame:
    """The pairs under other settings, by default longer shingles and a looser limit."""
    search = _build_deduplication(
        spark, data_dir, Similarity(max_distance, ngram_size)
    ).search
    return search.pairs().select(*_PAIR_KEY, "shared_shingles", "jaccard_similarity")


def closest_near_dup_pairs(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return the most similar pairs per crawl, for spot-checking what is removed."""
    return near_reports.closest_pairs(_build_deduplication(spark, data_dir), limit)


def near_dedup_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that remain after removing exact and near duplicates."""
    deduplicated = _build_deduplication(spark, data_dir).kept()
    return deduplicated.select(
        "line_id",
        "crawl_id",
        "source_file",
        domain("url").alias("domain"),
        "url",
        "text_len",
    )


def removed_docs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each removed near duplicate with its most similar earlier page."""
    return near_reports.removed_docs(_build_deduplication(spark, data_dir))


def removed_docs_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removed near duplicates per crawl and domain."""
    return near_reports.count_removed_by_domain(
        _build_deduplication(spark, data_dir).removed()
    )


def similarity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of pairs across four similarity bands."""
    return near_reports.similarity_bands(
        near_reports.count_pairs_by_doc_and_band(_build_deduplication(spark, data_dir))
    )


def cross_domain_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and cross-domain pairs per crawl."""
    dedup = _build_deduplication(spark, data_dir)
    return near_reports.cross_domain_pairs(
        dedup, near_reports.count_pairs_by_doc_and_band(dedup)
    )


def stage_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each crawl's pages at every pipeline stage, from parsed input to deduplicated output."""
    dedup = _build_deduplication(spark, data_dir)
    return near_reports.compute_stage_counters(
        dedup, near_reports.count_pairs_by_doc_and_band(dedup)
    )


def doc_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's outcome and the page it duplicates, if any."""
    return _build_deduplication(spark, data_dir).outcomes().drop("similarity")


def domain_duplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each domain's pages that duplicate another page in the crawl."""
    return near_reports.compute_domain_duplication(
        _build_deduplication(spark, data_dir)
    )


def near_dup_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pages that match directly or transitively into families (connected components)."""
    return near_reports.find_near_dup_families(_build_deduplication(spark, data_dir))


def transform_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all reports for a run into one table. See `plans.run_report` for its sections."""
    return run_report(_build_deduplication(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many pages each distance threshold from 0.05 to 0.40 would remove."""
    return tuning.sweep_thresholds(_build_deduplication(spark, data_dir))


def minhash_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recall of a search that uses the stored four-value MinHash signatures."""
    return tuning.compute_signature_recall(_build_deduplication(spark, data_dir))


def minhash_setting_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate recall, false candidates and cost for 24 MinHash settings, and flag the best one per crawl."""
    return tuning.grid_search_minhash_settings(_build_deduplication(spark, data_dir))


def documents_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same cleaning and deduplication to `documents`, a plain table of IDs and texts."""
    return deduplicate_corpus(
        read_table(spark, data_dir, "documents", spread_by="doc_id")
    )


def _build_deduplication(
    spark: SparkSession, data_dir: str, similarity: Similarity = Similarity()
) -> Deduplication:
    return Deduplication(
        read_table(spark, data_dir, "crawl_docs", spread_by="line_id"),
        similarity=similarity,
    )
