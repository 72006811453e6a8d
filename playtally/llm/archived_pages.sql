-- What archiving the pages and reading them back must give, as DuckDB SQL.
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
compared AS (SELECT *, min(page_id) OVER (PARTITION BY payload) AS original FROM payloads)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha256(payload) AS payload_digest,
    if(payload_bytes >= 100 AND page_id > original, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', original, NULL) AS refers_to,
    NULL::VARCHAR AS problem
FROM compared
