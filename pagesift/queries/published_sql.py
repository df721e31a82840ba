"""DuckDB SQL equivalents of the queries in `queries.published`."""

from pagesift.queries.shared_sql import shingles_expr, tokens_expr

DASHBOARD_SUMMARY = """
SELECT count(*) AS total_docs, count(DISTINCT domain) AS unique_domains, count(DISTINCT crawl_date) AS crawl_dates,
    avg(text_len) AS avg_text_length
FROM published_docs
"""

DASHBOARD_TOP_DOMAINS = """
SELECT domain, count(*) AS doc_count FROM published_docs WHERE domain IS NOT NULL
GROUP BY domain ORDER BY doc_count DESC, domain LIMIT 15
"""

DASHBOARD_DOCS_OVER_TIME = """
SELECT crawl_date, count(*) AS doc_count FROM published_docs WHERE crawl_date IS NOT NULL GROUP BY crawl_date
"""

CRAWL_OVERLAP = """
WITH crawls AS (SELECT crawl_id, list(DISTINCT text_norm) AS texts FROM published_docs GROUP BY crawl_id)
SELECT a.crawl_id AS crawl_id_a, b.crawl_id AS crawl_id_b, len(a.texts) AS texts_a, len(b.texts) AS texts_b,
    len(list_intersect(a.texts, b.texts)) AS shared_texts, shared_texts / (texts_a + texts_b - shared_texts) AS overlap
FROM crawls a JOIN crawls b ON a.crawl_id < b.crawl_id
"""

SIGNATURE_BUCKET_LOAD = r"""
WITH entries AS (
    SELECT crawl_id, doc_id, unnest(range(4))::INT AS table_no,
        unnest(regexp_extract_all(minhash_signature_json, '[-+.0-9eE]+'))::DOUBLE AS bucket
    FROM published_docs
    WHERE json_valid(minhash_signature_json)
        AND regexp_full_match(minhash_signature_json, '\s*\[(\s*\[\s*[-+.0-9eE]+\s*\]\s*,?){4}\]\s*')
), buckets AS (
    SELECT crawl_id, table_no, count(DISTINCT doc_id) AS docs FROM entries GROUP BY crawl_id, table_no, bucket
)
SELECT crawl_id, table_no, count(*) AS bucket_count, max(docs) AS largest_bucket,
    sum(docs * (docs - 1) // 2)::BIGINT AS candidate_pairs
FROM buckets GROUP BY ALL
"""

MIRROR_DOMAINS = """
WITH links AS (
    SELECT least(domain_a, domain_b) AS domain_low, greatest(domain_a, domain_b) AS domain_high,
        crawl_id, doc_id_a, doc_id_b, max(jaccard_similarity) AS similarity
    FROM published_audit WHERE domain_a <> domain_b GROUP BY ALL
)
SELECT domain_low, domain_high, count(*) AS link_count, count(DISTINCT crawl_id) AS crawl_count,
    avg(similarity) AS mean_similarity
FROM links GROUP BY ALL
"""

AUDIT_RECONCILIATION = """
WITH kept AS (
    SELECT DISTINCT crawl_id, doc_id, true AS is_kept FROM published_docs
), removed AS (
    SELECT DISTINCT crawl_id, doc_id_b AS doc_id, true AS is_removed FROM published_audit
), ids AS (
    SELECT * FROM kept FULL JOIN removed USING (crawl_id, doc_id)
), matches AS (
    SELECT a.crawl_id, doc_id_b AS doc_id, count(DISTINCT doc_id_a) AS partners,
        bool_or(ids.is_removed) AS some_removed, bool_or(ids.doc_id IS NULL) AS some_unknown
    FROM published_audit a LEFT JOIN ids ON ids.crawl_id = a.crawl_id AND ids.doc_id = a.doc_id_a GROUP BY 1, 2
)
SELECT crawl_id, count(is_kept) AS kept_docs, count(is_removed) AS removed_docs,
    count(*) FILTER (is_kept AND is_removed) AS removed_but_kept, count(*) FILTER (partners > 1) AS several_matches,
    count(*) FILTER (some_removed) AS match_removed, count(*) FILTER (some_unknown) AS match_unknown
FROM ids LEFT JOIN matches USING (crawl_id, doc_id) GROUP BY crawl_id
"""

PAGE_HISTORY = f"""
WITH versions AS (
    SELECT *, {shingles_expr("tokens")} AS shingles
    FROM (SELECT crawl_id, url, doc_id, text_norm, {tokens_expr("text_norm")} AS tokens FROM published_docs)
    QUALIFY row_number() OVER (PARTITION BY crawl_id, url ORDER BY doc_id, text_norm) = 1
), steps AS (
    SELECT *, (row_number() OVER page)::INTEGER AS version_no, lag(crawl_id) OVER page AS previous_crawl_id,
        lag(text_norm) OVER page AS old_text, lag(shingles) OVER page AS old_shingles
    FROM versions WINDOW page AS (PARTITION BY url ORDER BY crawl_id)
)
SELECT crawl_id, url, doc_id, version_no, previous_crawl_id,
    CASE WHEN len(shingles) > 0 AND len(old_shingles) > 0
        THEN len(list_intersect(shingles, old_shingles)) / len(list_distinct(shingles || old_shingles))
    END AS jaccard_similarity,
    CASE WHEN version_no = 1 THEN 'new' WHEN text_norm = old_text THEN 'unchanged'
        WHEN jaccard_similarity > 0.75 THEN 'near_copy' ELSE 'rewritten' END AS change_kind
FROM steps
"""

AUDIT_CHAIN_ROOTS = """
WITH RECURSIVE pointers AS (
    SELECT crawl_id, doc_id_b AS doc_id, min(doc_id_a) AS target
    FROM published_audit WHERE doc_id_a < doc_id_b GROUP BY ALL
), walk AS (
    SELECT crawl_id, doc_id, target, 1::BIGINT AS hops FROM pointers
    UNION ALL
    SELECT w.crawl_id, w.doc_id, p.target, w.hops + 1
    FROM walk w JOIN pointers p ON p.crawl_id = w.crawl_id AND p.doc_id = w.target
), ends AS (
    SELECT crawl_id, doc_id, arg_max(target, hops) AS root_doc_id, max(hops) AS hops FROM walk GROUP BY 1, 2
)
SELECT *, (SELECT min(url) FROM published_docs d WHERE d.crawl_id = e.crawl_id AND d.doc_id = e.root_doc_id) AS root_url
FROM ends e
"""
