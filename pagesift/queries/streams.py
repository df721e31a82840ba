"""Streaming jobs. Each runs until all available input is processed, then returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from pagesift import schemas
from pagesift.plans.incremental import IncrementalDedupTable
from pagesift.settings import MINHASH_SIMILARITY
from pagesift.sinks.raw_folder import RawFolder
from pagesift.sources.tables import read_table, stream_parquet, table_path
from pagesift.storage.scratch import new_work_folder
from pagesift.streaming.dashboard import DashboardCountsTable
from pagesift.streaming.deduplicate import ExactDedupTable, start_near_dedup_stream
from pagesift.streaming.extract import ExtractedDocs


def stream_wet_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the `wet_files` archives in the raw folder and extract documents as the stream discovers each file."""
    root = new_work_folder(spark, "stream")
    raw_folder = RawFolder(spark, root)
    extracted_docs = ExtractedDocs(spark, f"{root}/docs")
    raw_folder.land_all(read_table(spark, data_dir, "wet_files"))
    extracted_docs.follow(raw_folder.stream_archives()).awaitTermination()
    return extracted_docs.read()


def stream_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate `crawl_docs` by normalized text within each crawl."""
    dedup_table = ExactDedupTable(spark, new_work_folder(spark, "stream"))
    dedup_table.follow(_stream_crawl_docs(spark, data_dir)).awaitTermination()
    return dedup_table.read()


def stream_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact and near-duplicates of earlier pages from `crawl_docs`, regardless of arrival order."""
    dedup_table = IncrementalDedupTable(
        spark, new_work_folder(spark, "stream"), similarity=MINHASH_SIMILARITY
    )
    start_near_dedup_stream(
        _stream_crawl_docs(spark, data_dir), dedup_table
    ).awaitTermination()
    return dedup_table.read().drop("text_norm")


def stream_dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of `published_docs` by date and domain."""
    counts_table = DashboardCountsTable(spark, new_work_folder(spark, "stream"))
    counts_table.follow(
        stream_parquet(
            spark, table_path(data_dir, "published_docs"), schemas.FINAL_DOCS
        )
    ).awaitTermination()
    return counts_table.read()


def _stream_crawl_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(
        spark, table_path(data_dir, "crawl_docs"), schemas.PARSED_DOCS
    )
