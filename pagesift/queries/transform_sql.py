"""DuckDB SQL equivalents of the queries in `queries.transform`."""

from pagesift.queries.shared_sql import near_dedup_ctes, crawl_timestamp_expr

WRITE_DUPLICATE_AUDIT = f"""
WITH {near_dedup_ctes()}
SELECT crawl_id, doc_id_a, doc_id_b, source_file_a, source_file_b, domain_a, domain_b, url_a, url_b,
    1 - jaccard_similarity AS jaccard_distance, jaccard_similarity, 1 AS match_rank
FROM best
"""

TRANSFORM_WITH_PREVIEWS = f"""
WITH {near_dedup_ctes()}, listed AS (
    SELECT s.*, {crawl_timestamp_expr("source_file")}::DATE AS crawl_date, jaccard_similarity,
        if(jaccard_similarity IS NULL, 'final', 'removed') AS listing
    FROM survivors s LEFT JOIN best ON line_id = line_id_b
)
SELECT crawl_id, listing,
    if(
        listing = 'final',
        row_number() OVER (own ORDER BY crawl_date NULLS FIRST, source_file NULLS FIRST, url, doc_id),
        row_number() OVER (own ORDER BY jaccard_similarity DESC, url, doc_id)
    )::INTEGER AS list_rank,
    count(*) OVER own AS listing_docs, doc_id, crawl_date, source_file, domain, url, left(text_norm, 140) AS preview,
    jaccard_similarity
FROM listed WINDOW own AS (PARTITION BY crawl_id, listing) QUALIFY list_rank <= 20
"""

TRIAL_RUN_CAPPED = f"""
WITH trial AS (
    SELECT * FROM crawl_docs WHERE source_file IS NOT NULL
    QUALIFY dense_rank() OVER (PARTITION BY crawl_id ORDER BY source_file) <= 10
        AND row_number() OVER (PARTITION BY crawl_id, source_file ORDER BY line_id) <= 300
), {near_dedup_ctes("trial")}
SELECT crawl_id, doc_id, line_id, source_file, url FROM kept WHERE doc_id < 2000
"""

LATE_ROWS_REDEDUP = f"""
WITH timely AS (
    SELECT * FROM crawl_docs
    QUALIFY epoch_us(parsed_at) - min(epoch_us(parsed_at)) OVER (PARTITION BY crawl_id) <= 504 * 3600000000
), kept_before AS (
    WITH {near_dedup_ctes("timely")} SELECT line_id, crawl_id, url FROM kept
), kept_after AS (
    WITH {near_dedup_ctes()} SELECT line_id, crawl_id, url FROM kept
)
SELECT *, 'added' AS change_kind FROM kept_after ANTI JOIN kept_before USING (line_id)
UNION ALL
SELECT *, 'withdrawn' FROM kept_before ANTI JOIN kept_after USING (line_id)
"""
