"""DuckDB queries for the corpus reports that can be expressed in SQL."""

ARCHIVED_RECORDS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), ranked AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_page,
           payload_bytes >= 100
           AND row_number() OVER (PARTITION BY payload_digest ORDER BY page_id) > 1 AS revisits
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN first_page END AS refers_to
FROM ranked
"""
