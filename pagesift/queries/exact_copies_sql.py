"""DuckDB SQL equivalents of `queries.exact_copies`."""

from pagesift.queries.shared_sql import DEDUP_ORDER_BY, exact_dedup_ctes

EXACT_DEDUP = f"""
WITH {exact_dedup_ctes()} SELECT line_id, crawl_id, source_file, domain, url, text, text_norm FROM survivors
"""

EXACT_DUPLICATE_GROUPS = f"""
WITH {exact_dedup_ctes()}
SELECT line_id, crawl_id, survivor AS kept_line_id, copies AS doc_count, source_file, url FROM grouped WHERE copies > 1
"""

LARGEST_EXACT_GROUPS = f"""
WITH {exact_dedup_ctes()}, texts AS (
    SELECT crawl_id, text_norm, count(*) AS doc_count,
        list(struct_pack(source_file, url) ORDER BY {DEDUP_ORDER_BY})[1:10] AS docs
    FROM clean GROUP BY crawl_id, text_norm HAVING count(*) > 1
)
SELECT crawl_id, (row_number() OVER (PARTITION BY crawl_id ORDER BY doc_count DESC, text_norm))::INT AS group_rank,
    doc_count, text_norm, docs
FROM texts QUALIFY group_rank <= 10
"""

EXACT_DEDUP_COUNTERS = f"""
WITH {exact_dedup_ctes()}
SELECT crawl_id, count(line_id) AS docs_before, count(*) FILTER (line_id = survivor) AS docs_after,
    count(*) FILTER (line_id = survivor AND copies > 1) AS duplicate_groups,
    coalesce(sum(length(text)), 0)::BIGINT AS chars_before,
    coalesce(sum(length(text)) FILTER (line_id = survivor), 0)::BIGINT AS chars_after
FROM (SELECT DISTINCT crawl_id FROM crawl_docs) LEFT JOIN grouped USING (crawl_id) GROUP BY crawl_id
"""

DENSE_DOC_IDS = f"WITH {exact_dedup_ctes()} SELECT line_id, crawl_id, doc_id, source_file, url FROM survivors"
