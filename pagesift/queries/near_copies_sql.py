"""DuckDB SQL equivalents of the queries in `queries.near_copies`."""

from pagesift.queries.shared_sql import (
    DOC_FILTER_PREDICATE,
    domain_expr,
    near_dedup_ctes,
)

_PAIR_DETAIL_COLUMNS = """
    crawl_id, line_id_a, line_id_b, source_file_a, source_file_b, domain_a, domain_b, url_a, url_b,
    1 - jaccard_similarity AS jaccard_distance, jaccard_similarity,
    left(text_norm_a, 140) AS preview_a, left(text_norm_b, 140) AS preview_b"""

NEAR_DUP_PAIRS = f"WITH {near_dedup_ctes()} SELECT {_PAIR_DETAIL_COLUMNS} FROM pairs"

NEAR_DUP_PAIRS_TRIGRAM = f"""
WITH {near_dedup_ctes(size=3, above_percent=60)}
SELECT crawl_id, line_id_a, line_id_b, shared::INT AS shared_shingles, jaccard_similarity FROM pairs
"""

CLOSEST_NEAR_DUP_PAIRS = f"""
WITH {near_dedup_ctes()}
SELECT {_PAIR_DETAIL_COLUMNS},
    (row_number() OVER (PARTITION BY crawl_id ORDER BY jaccard_similarity DESC, url_a, doc_id_a, line_id_b))::INT
        AS pair_rank
FROM pairs QUALIFY pair_rank <= 50
"""

NEAR_DEDUP_KEPT = f"WITH {near_dedup_ctes()} SELECT line_id, crawl_id, source_file, domain, url, text_len FROM kept"

REMOVED_DOCS_REPORT = f"""
WITH {near_dedup_ctes()}
SELECT line_id_b AS removed_line_id, crawl_id, jaccard_similarity, source_file_a AS kept_source_file,
    url_a AS kept_url, source_file_b AS removed_source_file, url_b AS removed_url,
    left(text_norm_b, 140) AS removed_preview
FROM best
"""

REMOVED_DOCS_BY_DOMAIN = f"""
WITH {near_dedup_ctes()} SELECT crawl_id, domain_b AS removed_domain, count(*) AS removed_docs FROM best GROUP BY ALL
"""

SIMILARITY_BANDS = f"""
WITH {near_dedup_ctes()}
SELECT crawl_id,
    CASE WHEN 100 * shared >= 95 * either THEN '0.95-1.00' WHEN 100 * shared >= 90 * either THEN '0.90-0.95'
        WHEN 100 * shared >= 85 * either THEN '0.85-0.90' ELSE '0.75-0.85' END AS similarity_band,
    count(*) AS pair_count
FROM pairs GROUP BY ALL
"""

CROSS_DOMAIN_PAIRS = f"""
WITH {near_dedup_ctes()}
SELECT crawl_id, count(line_id_a) AS pair_count, count(*) FILTER (domain_a <> domain_b) AS cross_domain_pairs
FROM (SELECT DISTINCT crawl_id FROM crawl_docs) LEFT JOIN pairs USING (crawl_id) GROUP BY crawl_id
"""

STAGE_COUNTERS = f"""
WITH {near_dedup_ctes()}, crawls AS (
    SELECT crawl_id, count(*) AS input_rows, count(*) FILTER ({DOC_FILTER_PREDICATE}) AS passed_rows FROM crawl_docs GROUP BY ALL
)
SELECT c.*,
    (SELECT count(*) FROM clean WHERE crawl_id = c.crawl_id) AS clean_rows,
    (SELECT count(*) FROM survivors WHERE crawl_id = c.crawl_id AND copies > 1) AS exact_groups,
    (SELECT count(*) FROM survivors WHERE crawl_id = c.crawl_id) AS survivors,
    (SELECT count(*) FROM sets WHERE crawl_id = c.crawl_id AND len(shingles) > 0) AS shingled_docs,
    (SELECT count(*) FROM pairs WHERE crawl_id = c.crawl_id) AS near_pairs,
    (SELECT count(*) FROM best WHERE crawl_id = c.crawl_id) AS near_removed,
    (SELECT count(*) FROM kept WHERE crawl_id = c.crawl_id) AS kept_docs
FROM crawls c
"""


def _outcome_ctes(source_table: str, filtered_label: str) -> str:
    return f"""{near_dedup_ctes(source_table)}, outcomes AS (
    SELECT p.line_id, p.crawl_id, p.url,
        CASE WHEN survivor IS NULL THEN '{filtered_label}' WHEN survivor <> p.line_id THEN 'exact_copy'
            WHEN line_id_a IS NOT NULL THEN 'near_copy' ELSE 'kept' END AS outcome,
        coalesce(nullif(survivor, p.line_id), line_id_a) AS copy_of, jaccard_similarity AS similarity
    FROM {source_table} p LEFT JOIN grouped USING (line_id) LEFT JOIN best ON line_id_b = p.line_id
)"""


DOC_OUTCOMES = f"""
WITH {_outcome_ctes("crawl_docs", "filtered")} SELECT line_id, crawl_id, outcome, copy_of FROM outcomes
"""

DOMAIN_DUPLICATION = f"""
WITH {_outcome_ctes("crawl_docs", "filtered")}
SELECT crawl_id, {domain_expr("url")} AS domain, count(*) AS clean_docs,
    count(*) FILTER (outcome = 'exact_copy') AS exact_removed, count(*) FILTER (outcome = 'near_copy') AS near_removed,
    count(*) FILTER (outcome = 'kept') AS kept_docs, 1 - kept_docs / clean_docs AS duplicate_share
FROM outcomes WHERE outcome <> 'filtered' GROUP BY 1, 2
"""

DOCUMENTS_DEDUP = f"""
WITH corpus AS (
    SELECT doc_id AS line_id, '' AS crawl_id, '' AS source_file, '' AS url,
        length(d.text) AS text_len, left(d.text, 4000) AS text
    FROM documents d
), {_outcome_ctes("corpus", "too_short")}
SELECT line_id AS doc_id, outcome, copy_of, similarity FROM outcomes
"""

NEAR_DUP_FAMILIES = f"""
WITH RECURSIVE {near_dedup_ctes()}, edges AS (
    SELECT line_id_a AS node, line_id_b AS other FROM pairs UNION ALL SELECT line_id_b, line_id_a FROM pairs
), reach AS (
    SELECT node, node AS reached FROM edges
    UNION
    SELECT reach.node, edges.other FROM reach JOIN edges ON edges.node = reach.reached
)
SELECT node AS line_id, crawl_id, arg_min(reached, doc_id) AS family_id, count(*) AS family_size,
    (SELECT count(*) FROM edges WHERE edges.node = reach.node) AS match_count
FROM reach JOIN survivors ON survivors.line_id = reached GROUP BY node, crawl_id
"""

THRESHOLD_SWEEP = f"""
WITH {near_dedup_ctes(above_percent=60)}, limits AS (
    SELECT crawl_id, docs, unnest(range(5, 45, 5))::INT AS limit_percent
    FROM (SELECT crawl_id, count(*) AS docs FROM survivors GROUP BY ALL)
)
SELECT l.crawl_id, limit_percent, count(line_id_b) AS pair_count, count(DISTINCT line_id_b) AS removed_docs,
    docs - removed_docs AS kept_docs
FROM limits l LEFT JOIN pairs p ON p.crawl_id = l.crawl_id AND 100 * (either - shared) < limit_percent * either
GROUP BY l.crawl_id, limit_percent, docs
"""
