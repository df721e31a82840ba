"""DuckDB SQL equivalents of `queries.cleaning`."""

from pagesift.queries.shared_sql import (
    URL_BLOCKLIST_PATTERN,
    DOC_FILTER_PREDICATE,
    domain_expr,
    lowercase_expr,
    normalized_text_expr,
    shingles_expr,
    crawl_timestamp_expr,
    exact_dedup_ctes,
    tokens_expr,
)

EXTRACT_DOMAINS = f"SELECT line_id, url, {domain_expr('url')} AS domain FROM crawl_docs"

CRAWL_TIMESTAMPS = f"""
SELECT line_id, {crawl_timestamp_expr("source_file")} AS crawl_file_timestamp, crawl_file_timestamp::DATE AS crawl_date
FROM crawl_docs
"""

FILTER_DOCS = f"""
SELECT line_id, crawl_id,
    CASE WHEN coalesce(text_len, 0) < 200 THEN 'too_short' WHEN url IS NULL THEN 'no_url'
        WHEN regexp_matches(url, {URL_BLOCKLIST_PATTERN}) THEN 'blocked' ELSE 'passed' END AS verdict,
    CASE WHEN verdict = 'blocked' THEN lower(regexp_extract(url, {URL_BLOCKLIST_PATTERN})) END AS blocked_word
FROM crawl_docs
"""

DOCS_PER_SOURCE_FILE = f"""
SELECT crawl_id, source_file, count(*) AS parsed_docs, count(*) FILTER ({DOC_FILTER_PREDICATE}) AS passed_docs
FROM crawl_docs GROUP BY ALL
"""

FIRST_DOCS_PER_FILE = """
SELECT line_id, crawl_id, source_file,
    (row_number() OVER (PARTITION BY crawl_id, source_file ORDER BY line_id))::INT AS sample_no,
    url, left(d.text, 4000) AS text, least(length(d.text), 4000) AS text_len
FROM crawl_docs d WHERE url <> '' AND length(d.text) >= 200 QUALIFY sample_no <= 300
"""

NORMALIZE_TEXT = f"""
SELECT line_id, {normalized_text_expr("text")} AS text_norm, length(text_norm) AS norm_len,
    coalesce(norm_len >= 200, false) AS long_enough
FROM crawl_docs
"""

NORMALIZE_TEXT_STRIP_LINKS = rf"""
WITH unlinked AS (
    SELECT line_id, regexp_replace(
        regexp_replace({lowercase_expr("text")}, 'https?://[^ \t-\r]+', ' ', 'g'), 'www\.[^ \t-\r]+', ' ', 'g') AS text
    FROM crawl_docs
), unnumbered AS (
    SELECT line_id, regexp_replace(regexp_replace(text, '[^a-z0-9]', ' ', 'g'), '\b[0-9]+\b', ' ', 'g') AS text
    FROM unlinked
)
SELECT line_id, left(trim(regexp_replace(text, ' +', ' ', 'g')), 4000) AS text_norm,
    coalesce(length(text_norm) >= 200, false) AS long_enough
FROM unnumbered
"""

SHINGLE_SETS = f"""
WITH {exact_dedup_ctes()}, tokenised AS (SELECT line_id, {tokens_expr("text_norm")} AS tokens FROM clean)
SELECT line_id, len(tokens)::INT AS token_count, len(shingles)::INT AS shingle_count, shingles
FROM (SELECT *, list_sort({shingles_expr("tokens")}) AS shingles FROM tokenised) WHERE len(tokens) >= 2
"""
