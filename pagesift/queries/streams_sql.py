"""DuckDB SQL equivalents of the queries in `queries.streams`."""

STREAM_DASHBOARD_COUNTS = """
SELECT crawl_date, domain, count(*) AS doc_count, count(text_len) AS measured_docs,
    sum(text_len)::BIGINT AS total_text_len
FROM published_docs GROUP BY ALL
"""
