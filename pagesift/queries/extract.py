"""Extract records and documents from the archives in `wet_files` and the raw lines in `jsonl_lines`."""

from pyspark.sql import DataFrame, SparkSession

from pagesift.plans import extract
from pagesift.settings import Cleaning
from pagesift.sinks.raw_folder import RawFolder
from pagesift.sources.tables import read_table
from pagesift.storage.scratch import new_work_folder


def wet_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files are readable archives, their processing order and how much text they contain."""
    return extract.inventory(_read_wet_files(spark, data_dir))


def wet_parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all readable archives and write their records, unfiltered and untruncated, to Parquet for later jobs."""
    return extract.archives_to_records(
        _read_wet_files(spark, data_dir), new_work_folder(spark, "records")
    )


def wet_to_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archives in a raw folder and convert them to JSON Lines documents for deduplication."""
    work_dir = new_work_folder(spark, "extract")
    raw_folder = RawFolder(spark, work_dir)
    raw_folder.land_all(_read_wet_files(spark, data_dir))
    return extract.archives_to_json_lines(
        raw_folder.archives(), f"{work_dir}/extracted"
    )


def wet_sample_per_file(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1000,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Sample URLs and texts from the start of each archive, and report how many records were scanned."""
    return extract.sample_archives(
        _read_wet_files(spark, data_dir),
        new_work_folder(spark, "sample"),
        limit,
        cleaning,
    )


def read_jsonl_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON Lines documents into a common schema. Malformed lines are flagged and quarantined for inspection."""
    return extract.import_json_lines(
        read_table(spark, data_dir, "jsonl_lines"), new_work_folder(spark, "quarantine")
    )


def _read_wet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wet_files", spread_by="source_file")
