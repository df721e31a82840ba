"""Reports on the published documents (`published_docs`) and their duplicate audit (`published_audit`)."""

from pyspark.sql import DataFrame, SparkSession

from pagesift.plans import across_crawls, audit, dashboard, tuning
from pagesift.sources.tables import read_table


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics: document, domain and crawl date counts, and mean text length."""
    return dashboard.summary(_docs(spark, data_dir))


def dashboard_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics per crawl and overall, with the distinct domain count estimated from a sketch."""
    return dashboard.estimated_summary(_docs(spark, data_dir))


def dashboard_top_domains(
    spark: SparkSession, data_dir: str, limit: int = 15
) -> DataFrame:
    """Return the top domains by document count."""
    return dashboard.top_domains(_docs(spark, data_dir), limit)


def dashboard_docs_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per crawl date."""
    return dashboard.docs_over_time(_docs(spark, data_dir))


def crawl_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct texts shared by each pair of crawls."""
    return across_crawls.crawl_overlap(_docs(spark, data_dir))


def page_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes to each URL's text across crawls."""
    return across_crawls.page_history(_docs(spark, data_dir))


def signature_bucket_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of a similarity search over the stored MinHash signatures."""
    return tuning.compute_signature_bucket_load(_docs(spark, data_dir))


def mirror_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of domains that host near-duplicates of each other's pages."""
    return audit.mirror_domains(_read_published_audit(spark, data_dir))


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each crawl's published documents with its duplicate audit."""
    return audit.reconcile(
        _read_published_audit(spark, data_dir), _docs(spark, data_dir)
    )


def audit_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each removed document to the root of its match chain."""
    return audit.resolve_chain_roots(
        _read_published_audit(spark, data_dir), _docs(spark, data_dir)
    )


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_docs")


def _read_published_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_audit")
