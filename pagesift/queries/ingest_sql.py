"""DuckDB SQL equivalents of `queries.ingest`."""

_LISTED_FILES_CTE = """
listed AS (
    SELECT DISTINCT crawl_id, regexp_extract(wet_path, '[^/]*$') AS source_file,
        'raw/' || crawl_id || '/' || source_file AS object_name
    FROM wet_manifest WHERE source_file <> ''
), offered AS (
    SELECT listed.*, file_bytes, CASE WHEN file_bytes IS NULL THEN 'failed' ELSE 'landed' END AS status
    FROM listed LEFT JOIN wet_files USING (crawl_id, source_file)
)"""

INGEST_CRAWL_FILES = f"""
WITH {_LISTED_FILES_CTE}
SELECT crawl_id, source_file, status, CASE WHEN status = 'landed' THEN object_name END AS object_name,
    octet_length(file_bytes) AS size_bytes, md5(file_bytes) AS md5
FROM offered
"""

INGEST_SAMPLED_FILES = f"""
WITH {_LISTED_FILES_CTE}, drawn AS (
    SELECT *, count(*) OVER (PARTITION BY crawl_id) AS candidate_count FROM offered
    QUALIFY row_number() OVER (PARTITION BY crawl_id ORDER BY md5(crawl_id || ':10:' || source_file)) <= 10
)
SELECT crawl_id, (row_number() OVER (PARTITION BY crawl_id ORDER BY source_file))::INT AS pick_no,
    source_file, status, candidate_count
FROM drawn
"""

RESUME_INGEST = f"""
WITH {_LISTED_FILES_CTE}
SELECT crawl_id, source_file,
    CASE WHEN held.size_bytes IS NOT NULL THEN 'skipped' WHEN status = 'landed' THEN 'fetched' ELSE 'failed' END
        AS action,
    coalesce(held.size_bytes, octet_length(file_bytes)) AS size_bytes
FROM offered LEFT JOIN landed_files held USING (object_name)
"""

LANDING_RECONCILIATION = f"""
WITH {_LISTED_FILES_CTE}, held AS (
    SELECT object_name, size_bytes AS landed_bytes FROM landed_files WHERE NOT ends_with(object_name, '/')
), sources AS (
    SELECT 'raw/' || crawl_id || '/' || source_file AS object_name, octet_length(file_bytes) AS source_bytes
    FROM wet_files
)
SELECT object_name,
    CASE WHEN crawl_id IS NULL THEN 'stray' WHEN landed_bytes IS NULL THEN 'missing'
        WHEN source_bytes IS NULL THEN 'unverified' WHEN landed_bytes = source_bytes THEN 'complete'
        ELSE 'wrong_size' END AS state,
    landed_bytes, source_bytes
FROM listed FULL JOIN held USING (object_name) LEFT JOIN sources USING (object_name)
"""
