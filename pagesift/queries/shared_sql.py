"""SQL expressions and CTEs shared by this package's DuckDB queries."""


def domain_expr(url: str) -> str:
    return f"regexp_extract({url}, 'https?://([^/]+)', 1)"


def crawl_timestamp_expr(file_name: str) -> str:
    return rf"try_strptime(regexp_extract({file_name}, 'CC-MAIN-(\d{{14}})-', 1), '%Y%m%d%H%M%S')"


def lowercase_expr(text: str) -> str:
    """Lowercase `text`, mapping dotted capital I to i plus a combining dot as Unicode does (DuckDB omits the dot)."""
    return f"lower(replace({text}, chr(304), 'i' || chr(775)))"


def normalized_text_expr(text: str) -> str:
    return rf"left(trim(regexp_replace({lowercase_expr(text)}, '[^a-z0-9\\]+', ' ', 'g')), 4000)"


def tokens_expr(text_norm: str) -> str:
    return f"regexp_extract_all({text_norm}, '[a-z0-9]{{2,}}')"


def shingles_expr(tokens: str, size: int = 2) -> str:
    ngram = f"array_to_string({tokens}[i:i + {size - 1}], ' ')"
    return f"list_distinct(list_transform(range(1, len({tokens}) - {size - 2}), lambda i: {ngram}))"


URL_BLOCKLIST_PATTERN = "'(?i)porn|xxx|adult'"
DOC_FILTER_PREDICATE = (
    f"text_len >= 200 AND NOT regexp_matches(url, {URL_BLOCKLIST_PATTERN})"
)
DEDUP_ORDER_BY = "source_file NULLS FIRST, url, line_id"


def exact_dedup_ctes(source_table: str = "crawl_docs") -> str:
    """Build the CTEs `clean`, `grouped` (adds duplicate group size and survivor) and `survivors` (adds `doc_id`)."""
    return f"""
clean AS (
    SELECT * FROM (SELECT *, {normalized_text_expr("text")} AS text_norm FROM {source_table} WHERE {DOC_FILTER_PREDICATE})
    WHERE length(text_norm) >= 200
), grouped AS (
    SELECT *, count(*) OVER (PARTITION BY crawl_id, text_norm) AS copies,
        first_value(line_id) OVER (PARTITION BY crawl_id, text_norm ORDER BY {DEDUP_ORDER_BY}) AS survivor
    FROM clean
), survivors AS (
    SELECT *, {domain_expr("url")} AS domain,
        row_number() OVER (PARTITION BY crawl_id ORDER BY {DEDUP_ORDER_BY}) - 1 AS doc_id
    FROM grouped WHERE line_id = survivor
)"""


def near_dedup_ctes(
    source_table: str = "crawl_docs", size: int = 2, above_percent: int = 75
) -> str:
    """Extend `exact_dedup_ctes` with near-duplicate `pairs`, each removed document's `best` match, and `kept` rows."""
    pair_columns = ", ".join(
        f"{side}.{column} AS {column}_{side}"
        for column in ("line_id", "doc_id", "source_file", "domain", "url", "text_norm")
        for side in "ab"
    )
    return f"""{exact_dedup_ctes(source_table)}, sets AS (
    SELECT crawl_id, doc_id, {shingles_expr("tokens", size)} AS shingles
    FROM (SELECT *, {tokens_expr("text_norm")} AS tokens FROM survivors)
), entries AS (
    SELECT crawl_id, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), meetings AS (
    SELECT crawl_id, a.doc_id AS earlier, b.doc_id AS later, count(*) AS shared, a.size + b.size - count(*) AS either
    FROM entries a JOIN entries b USING (crawl_id, shingle)
    WHERE a.doc_id < b.doc_id GROUP BY crawl_id, a.doc_id, b.doc_id, a.size, b.size
), pairs AS (
    SELECT m.crawl_id, {pair_columns}, shared, either, shared / either AS jaccard_similarity
    FROM meetings m
    JOIN survivors a ON a.crawl_id = m.crawl_id AND a.doc_id = m.earlier
    JOIN survivors b ON b.crawl_id = m.crawl_id AND b.doc_id = m.later
    WHERE 100 * shared > {above_percent} * either
), best AS (
    SELECT * FROM pairs
    QUALIFY row_number() OVER (PARTITION BY line_id_b ORDER BY jaccard_similarity DESC, url_a, doc_id_a) = 1
), kept AS (
    SELECT * FROM survivors WHERE line_id NOT IN (SELECT line_id_b FROM pairs)
)"""
