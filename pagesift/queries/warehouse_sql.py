"""DuckDB SQL equivalents of the queries in `queries.warehouse`."""

from pagesift.queries.shared_sql import (
    URL_BLOCKLIST_PATTERN,
    DEDUP_ORDER_BY,
    domain_expr,
    crawl_timestamp_expr,
    exact_dedup_ctes,
)


def _table_summary_sql(subquery: str) -> str:
    return f"""
SELECT crawl_id, crawl_date, count(*) AS row_count, count(DISTINCT doc_id) AS doc_count,
    sum(text_len)::BIGINT AS total_text_len
FROM ({subquery}) GROUP BY ALL
"""


WAREHOUSE_LOAD_TRUNCATE = _table_summary_sql(
    "FROM staged_docs WHERE crawl_id = (SELECT max(crawl_id) FROM staged_docs)"
)

WAREHOUSE_LOAD_APPEND = _table_summary_sql(
    "FROM published_docs UNION ALL BY NAME FROM staged_docs"
)

REPLACE_CRAWL_OUTPUTS = _table_summary_sql(
    "FROM published_docs ANTI JOIN staged_docs USING (crawl_id) UNION ALL BY NAME FROM staged_docs"
)

WAREHOUSE_LOAD_IF_EMPTY = """
WITH crawls AS (
    SELECT crawl_id, count(*) AS staged_rows,
        (SELECT count(*) FROM published_docs WHERE crawl_id = s.crawl_id) AS rows_before
    FROM staged_docs s GROUP BY crawl_id
)
SELECT crawl_id, if(rows_before > 0, 'refused', 'loaded') AS outcome, staged_rows, rows_before,
    if(rows_before > 0, rows_before, staged_rows) AS rows_after
FROM crawls
"""

WAREHOUSE_CLUSTER_TABLE = """
SELECT crawl_date, domain, crawl_id, count(*) AS row_count, min(doc_id) AS min_doc_id, max(doc_id) AS max_doc_id
FROM published_docs GROUP BY ALL
"""

WAREHOUSE_REPAIR = f"""
SELECT DISTINCT * REPLACE (
    {crawl_timestamp_expr("source_file")}::DATE AS crawl_date, {crawl_timestamp_expr("source_file")} AS crawl_file_timestamp,
    {domain_expr("url")} AS domain, length(text) AS text_len
) FROM published_docs
"""

WAREHOUSE_DOMAIN_DRILLDOWN = """
WITH recent AS (
    SELECT * FROM published_docs WHERE crawl_date IS NOT NULL QUALIFY dense_rank() OVER (ORDER BY crawl_date DESC) <= 7
)
SELECT crawl_date, domain, crawl_id, doc_id, url, text_len, left(text_norm, 140) AS preview FROM recent
WHERE domain = (SELECT domain FROM recent WHERE domain IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
"""

MERGE_NEW_DOCS = f"""
WITH {exact_dedup_ctes()}
SELECT line_id, crawl_id, source_file, url, text_norm, count(*) OVER (PARTITION BY text_norm) AS copy_count
FROM clean ANTI JOIN published_docs USING (text_norm)
QUALIFY row_number() OVER (PARTITION BY text_norm ORDER BY crawl_id, {DEDUP_ORDER_BY}) = 1
"""

VALIDATE_STAGED_DOCS = f"""
WITH docs AS (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY crawl_id, text_norm) AS holders FROM staged_docs)
SELECT crawl_id, count(*) AS row_count, count(*) - count(DISTINCT doc_id) AS repeated_ids,
    count(DISTINCT text_norm) FILTER (holders > 1) AS shared_texts,
    count(*) FILTER (text_len IS DISTINCT FROM length(text)) AS bad_text_len,
    count(*) FILTER (length(text_norm) NOT BETWEEN 200 AND 4000) AS bad_norm_length,
    count(*) FILTER (regexp_matches(url, {URL_BLOCKLIST_PATTERN})) AS blocked_urls,
    count(*) FILTER (domain IS DISTINCT FROM {domain_expr("url")}) AS bad_domain,
    count(*) FILTER (crawl_date IS DISTINCT FROM {crawl_timestamp_expr("source_file")}::DATE) AS bad_date
FROM docs GROUP BY crawl_id
"""

RERUN_CHANGES = """
WITH published AS (
    SELECT crawl_id, source_file, url, list_sort(list(DISTINCT text_norm)) AS old_texts
    FROM published_docs SEMI JOIN staged_docs USING (crawl_id) GROUP BY ALL
), staged AS (
    SELECT crawl_id, source_file, url, list_sort(list(DISTINCT text_norm)) AS new_texts
    FROM staged_docs SEMI JOIN published_docs USING (crawl_id) GROUP BY ALL
)
SELECT crawl_id, source_file, url,
    CASE WHEN old_texts IS NULL THEN 'added' WHEN new_texts IS NULL THEN 'dropped' ELSE 'changed' END AS change_kind,
    coalesce(len(old_texts), 0) AS published_texts, coalesce(len(new_texts), 0) AS staged_texts
FROM published FULL JOIN staged USING (crawl_id, source_file, url) WHERE old_texts IS DISTINCT FROM new_texts
"""
