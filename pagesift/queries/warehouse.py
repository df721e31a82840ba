"""Loads into a warehouse seeded with `published_docs`, and pre-load checks on `staged_docs`."""

from pyspark.sql import DataFrame, SparkSession

from pagesift.operators.per_crawl import collect_crawl_ids
from pagesift.plans import across_crawls, load, quality
from pagesift.plans.dashboard import top_domain_docs
from pagesift.sinks.crawl_outputs import CrawlOutputs
from pagesift.sinks.warehouse import WarehouseTable, WriteMode
from pagesift.sources.tables import read_table, table_path
from pagesift.storage.folders import escape_name
from pagesift.storage.scratch import new_work_folder


def warehouse_load_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table with the latest staged crawl and return a summary of its contents."""
    table = _create_published_table(spark, data_dir)
    staged_df = read_table(spark, data_dir, "staged_docs")
    latest_crawl_ids = collect_crawl_ids(staged_df)[-1:]
    outputs = CrawlOutputs(spark, new_work_folder(spark, "outputs"))
    outputs.replace_final_docs(staged_df, latest_crawl_ids)
    load.load_crawls(outputs, latest_crawl_ids, table, WriteMode.TRUNCATE)
    return load.content_by_date(table.read())


def warehouse_load_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged files to the table and return a summary of its contents."""
    table = _create_published_table(spark, data_dir)
    table.load(
        load.read_final_docs(spark, table_path(data_dir, "staged_docs")),
        WriteMode.APPEND,
    )
    return load.content_by_date(table.read())


def warehouse_load_if_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each staged crawl into its own table, only if that table is empty."""
    root = new_work_folder(spark, "warehouse")

    def get_crawl_table(crawl_id: str) -> WarehouseTable:
        return WarehouseTable(spark, f"{root}/{escape_name(crawl_id)}")

    load.load_where_empty(
        read_table(spark, data_dir, "published_docs"), get_crawl_table
    )
    return load.load_where_empty(
        read_table(spark, data_dir, "staged_docs"), get_crawl_table
    )


def replace_crawl_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the staged crawls' outputs and return a summary of all stored documents."""
    outputs = CrawlOutputs(spark, new_work_folder(spark, "outputs"))
    outputs.replace_final_docs(read_table(spark, data_dir, "published_docs"))
    outputs.replace_final_docs(read_table(spark, data_dir, "staged_docs"))
    return load.content_by_date(outputs.final_docs())


def warehouse_cluster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the published documents clustered by date, domain and crawl, and return per-cluster statistics."""
    return load.content_by_cluster(_create_published_table(spark, data_dir).read())


def warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute dates, domains and text lengths, drop duplicate rows, and return the repaired table."""
    table = _create_published_table(spark, data_dir)
    load.repair(table)
    return table.read()


def warehouse_domain_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top domain's most recent documents from the partitioned and clustered table."""
    return top_domain_docs(_create_published_table(spark, data_dir).read())


def merge_new_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert texts from `crawl_docs` that are not already in the table and return the inserted pages."""
    pages_df = read_table(spark, data_dir, "crawl_docs", spread_by="line_id")
    return across_crawls.merge_new_docs(
        pages_df, _create_published_table(spark, data_dir)
    )


def near_matches_in_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pages in `crawl_docs` to their exact or near-duplicates among the published documents."""
    pages_df = read_table(spark, data_dir, "crawl_docs", spread_by="line_id")
    return across_crawls.find_warehouse_matches(
        pages_df, read_table(spark, data_dir, "published_docs")
    )


def validate_staged_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the transform's data quality rules in each staged crawl."""
    return quality.validate(read_table(spark, data_dir, "staged_docs"))


def rerun_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the staged reruns against the published crawls they would replace."""
    staged_df = read_table(spark, data_dir, "staged_docs")
    published_df = read_table(spark, data_dir, "published_docs")
    return quality.find_rerun_changes(staged_df, published_df)


def _create_published_table(spark: SparkSession, data_dir: str) -> WarehouseTable:
    table = WarehouseTable(spark, f"{new_work_folder(spark, 'warehouse')}/final_docs")
    table.load(read_table(spark, data_dir, "published_docs"))
    return table
