"""Ingest the archives listed in `wet_manifest`, fetching them from the `wet_files` table."""

from pyspark.sql import DataFrame, SparkSession

from pagesift.plans import ingest
from pagesift.sinks.raw_folder import RawFolder
from pagesift.sources.manifests import read_manifests, write_manifests
from pagesift.sources.tables import read_table
from pagesift.storage.scratch import new_work_folder


def ingest_crawl_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every archive in each crawl's gzip manifest, and report each file's size and checksum."""
    work_dir = new_work_folder(spark, "ingest")
    manifest = read_manifests(
        spark,
        write_manifests(
            read_table(spark, data_dir, "wet_manifest"), f"{work_dir}/manifests"
        ),
    )
    report = ingest.ingest(
        manifest, _read_wet_files(spark, data_dir), RawFolder(spark, work_dir)
    )
    return report.select(
        "crawl_id", "source_file", "status", "object_name", "size_bytes", "md5"
    )


def ingest_sampled_files(
    spark: SparkSession, data_dir: str, sample_size: int = 10, seed: str | None = None
) -> DataFrame:
    """Ingest a reproducible random sample of each crawl's archives."""
    manifest = read_table(spark, data_dir, "wet_manifest")
    raw_folder = RawFolder(spark, new_work_folder(spark, "ingest"))
    report = ingest.ingest(
        manifest,
        _read_wet_files(spark, data_dir),
        raw_folder,
        sample_size=sample_size,
        seed=seed,
    )
    return report.select(
        "crawl_id", "pick_no", "source_file", "status", "candidate_count"
    )


def resume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted ingest, fetching only the files not listed in `landed_files`."""
    manifest = read_table(spark, data_dir, "wet_manifest")
    landed_files = read_table(spark, data_dir, "landed_files")
    return ingest.resume(
        manifest,
        _read_wet_files(spark, data_dir),
        RawFolder(spark, new_work_folder(spark, "ingest")),
        landed_files,
    )


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, incomplete and unexpected files in the raw folder before a transform reads it."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("wet_manifest", "wet_files", "landed_files")
    )
    return ingest.reconcile(*tables)


def _read_wet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wet_files")
