"""Row-level transformations of the parsed pages in `crawl_docs`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length, size, sort_array

from pagesift.functions import shingles
from pagesift.functions.crawl_time import crawl_timestamp, utc_day
from pagesift.functions.urls import domain
from pagesift.operators.buckets import minhash_signature
from pagesift.operators.cleaning import clean_docs, with_text_norm, with_filter_verdict
from pagesift.operators.sampling import take_valid_docs_per_file
from pagesift.plans.deduplication import Deduplication
from pagesift.plans.exact_reports import docs_per_file
from pagesift.settings import Cleaning
from pagesift.sources.tables import read_table


def extract_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's domain exactly as it appears in the URL."""
    return read_table(spark, data_dir, "crawl_docs").select(
        "line_id", "url", domain("url").alias("domain")
    )


def crawl_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page's crawl timestamp from its archive file name; null if the name has no valid timestamp."""
    docs = read_table(spark, data_dir, "crawl_docs")
    timestamps = docs.select(
        "line_id", crawl_timestamp("source_file").alias("crawl_file_timestamp")
    )
    return timestamps.withColumn("crawl_date", utc_day("crawl_file_timestamp"))


def filter_docs(
    spark: SparkSession, data_dir: str, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Return each page's verdict from the minimum length and URL blocklist filters."""
    with_verdict = with_filter_verdict(
        read_table(spark, data_dir, "crawl_docs"), cleaning
    )
    return with_verdict.select("line_id", "crawl_id", "verdict", "blocked_word")


def docs_per_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages parsed from each archive and those that pass the filters."""
    return docs_per_file(Deduplication(read_table(spark, data_dir, "crawl_docs")))


def first_docs_per_file(
    spark: SparkSession, data_dir: str, limit: int = 300
) -> DataFrame:
    """Sample the first `limit` valid pages of each archive, so that no archive dominates the sample."""
    sample = take_valid_docs_per_file(read_table(spark, data_dir, "crawl_docs"), limit)
    return sample.select(
        "line_id", "crawl_id", "source_file", "sample_no", "url", "text", "text_len"
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each text for duplicate detection and flag whether the result meets the minimum length."""
    norm_len = octet_length("text_norm").cast("long").alias("norm_len")
    return with_text_norm(_read_crawl_docs(spark, data_dir)).select(
        "line_id", "text_norm", norm_len, "long_enough"
    )


def normalize_text_strip_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each text and strip links and numbers, so that pages differing only in those compare equal."""
    normalized = with_text_norm(
        _read_crawl_docs(spark, data_dir), Cleaning(strip_links=True)
    )
    return normalized.select("line_id", "text_norm", "long_enough")


def shingle_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted set of word bigrams used to measure similarity, for each clean page that has any."""
    tokenized = _read_docs_with_shingles(spark, data_dir).withColumn(
        "tokens", shingles.tokens("text_norm")
    )
    return tokenized.withColumn(
        "shingles", sort_array(shingles.shingles("tokens"))
    ).select(
        "line_id",
        size("tokens").alias("token_count"),
        size("shingles").alias("shingle_count"),
        "shingles",
    )


def hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each clean page's bigrams to the nonzero indices of a binary feature vector of length 65,536."""
    return (
        _read_docs_with_shingles(spark, data_dir)
        .withColumn("hashes", shingles.shingle_hashes("text_norm"))
        .select(
            "line_id",
            size("hashes").alias("shingle_count"),
            shingles.feature_indices("hashes").alias("positions"),
        )
    )


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean page's four MinHash values as JSON. Fixed hash functions make them comparable across runs."""
    hashed = clean_docs(_read_crawl_docs(spark, data_dir)).withColumn(
        "hashes", shingles.shingle_hashes("text_norm")
    )
    signature = shingles.signature_json(minhash_signature("hashes"))
    return hashed.select(
        "line_id",
        size("hashes").alias("shingle_count"),
        signature.alias("minhash_signature_json"),
    )


def _read_crawl_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_docs", spread_by="line_id")


def _read_docs_with_shingles(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_docs(_read_crawl_docs(spark, data_dir)).where(
        shingles.has_shingles("text_norm")
    )
