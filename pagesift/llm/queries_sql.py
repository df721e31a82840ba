"""DuckDB SQL reference implementations used to independently verify `llm.queries`."""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _crc32_sql(expr: str) -> str:
    """Build SQL for the bitwise CRC-32 of an ASCII string, using the reflected polynomial 0xEDB88320."""
    bits = f"list_transform(range(8 * length({expr})), lambda i: (ascii({expr}[i // 8 + 1])::BIGINT >> i % 8) & 1)"
    reducer = "lambda crc, digit: xor(crc >> 1, xor(crc & 1, digit) * 3988292384)"
    return f"xor(list_reduce(list_prepend(4294967295, {bits}), {reducer}), 4294967295)"


LINE_DEDUP = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, regexp_replace({_ascii_lower_sql("line")}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS key FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, coalesce(doc_id != keeper, false) AS dropped FROM keyed LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

# The columns of `language_model_scores` that do not depend on the Kneser-Ney model.
UNIGRAM_SCORES = rf"""
WITH folds AS (
    SELECT doc_id, {_crc32_sql("digits")} % 10 = 0 AS held_out, {_ascii_lower_sql("coalesce(text, '')")} AS text
    FROM (SELECT *, doc_id::VARCHAR AS digits FROM documents)
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(text, '[^ \t-\r]+'), ' end')) AS token FROM folds
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS known FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (known + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, train_tokens
"""
