"""Reports on the stored duplicate audit table. Document ids are unique only within a crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    greatest,
    isnull,
    least,
)

from pagesift.operators.graph import resolve_roots
from pagesift.operators.skew import lookup
from pagesift.operators.totals import sum_by_key, union_by_name
from pagesift.storage.scratch import store


def mirror_domains(audit: DataFrame) -> DataFrame:
    """Return the audit link count, crawl count and mean similarity for each pair of domains."""
    domains = {
        "domain_low": least("domain_a", "domain_b"),
        "domain_high": greatest("domain_a", "domain_b"),
    }
    pairs = audit.where("domain_a != domain_b").withColumns(domains)
    links = pairs.groupBy(*domains, "crawl_id", "doc_id_a", "doc_id_b").agg(
        F.max("jaccard_similarity").alias("best")
    )
    return links.groupBy(*domains).agg(
        count("*").alias("link_count"),
        count_distinct("crawl_id").alias("crawl_count"),
        avg("best").alias("mean_similarity"),
    )


def reconcile(audit: DataFrame, docs: DataFrame) -> DataFrame:
    """Count the kept ids, removed ids and inconsistencies between `audit` and `docs` for each crawl.

    `removed_but_kept`, `several_matches` and `match_unknown` should be 0. `match_removed` is expected in match chains.
    """
    flagged_ids = [
        docs.selectExpr("crawl_id", "doc_id", "true as kept", "false as removed"),
        audit.selectExpr(
            "crawl_id", "doc_id_b as doc_id", "false as kept", "true as removed"
        ),
    ]
    status_aggs = [bool_or(status).alias(status) for status in ("kept", "removed")]
    statuses = store(
        union_by_name(flagged_ids).groupBy("crawl_id", "doc_id").agg(*status_aggs)
    )

    links = audit.select("crawl_id", "doc_id_a", "doc_id_b")
    match_statuses = statuses.select("crawl_id", "removed", doc_id_a="doc_id")
    links_with_status = lookup(
        links, match_statuses, ["crawl_id", "doc_id_a"], "doc_id_b", "left"
    )
    match_flags = links_with_status.groupBy("crawl_id", "doc_id_b").agg(
        (F.min("doc_id_a") < F.max("doc_id_a")).cast("int").alias("several_matches"),
        bool_or("removed").cast("int").alias("match_removed"),
        bool_or(isnull("removed")).cast("int").alias("match_unknown"),
    )
    doc_flags = statuses.frame.selectExpr(
        "crawl_id",
        "int(kept) as kept_docs",
        "int(removed) as removed_docs",
        "int(kept and removed) as removed_but_kept",
    )
    return sum_by_key(["crawl_id"], doc_flags, match_flags.drop("doc_id_b"))


def resolve_chain_roots(audit: DataFrame, docs: DataFrame) -> DataFrame:
    """Resolve each removed document to the root of its match chain: its canonical document in the output."""
    back_links = audit.where("doc_id_a < doc_id_b")
    pointers = back_links.groupBy("crawl_id", col("doc_id_b").alias("node")).agg(
        F.min("doc_id_a").alias("target")
    )
    paths = resolve_roots(pointers, "crawl_id")

    join_keys = ["crawl_id", "root"]
    root_ids = store(paths.select(*join_keys).distinct())
    root_docs = lookup(
        docs.selectExpr("crawl_id", "doc_id as root", "url"),
        root_ids,
        join_keys,
        "url",
        "left_semi",
    )
    root_urls = store(root_docs.groupBy(*join_keys).agg(F.min("url").alias("root_url")))
    paths_with_urls = lookup(paths, root_urls, join_keys, "node", "left")
    return paths_with_urls.selectExpr(
        "crawl_id", "node as doc_id", "root as root_doc_id", "hops", "root_url"
    )
