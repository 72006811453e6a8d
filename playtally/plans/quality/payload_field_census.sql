WITH outer_fields AS (
    SELECT event_type, arrived_at, unnest(json_keys(doc)) AS field, unnest(doc -> '$.*') AS value FROM raw_events
),
fields AS (
    SELECT event_type, arrived_at, NULL AS parent, field, value FROM outer_fields
    UNION ALL
    SELECT event_type, arrived_at, field, unnest(json_keys(value)), unnest(value -> '$.*')
    FROM outer_fields WHERE json_type(value) = 'OBJECT'
)
SELECT
    event_type, parent, field,
    CASE json_type(value)
        WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'number'
        WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
        ELSE coalesce(lower(json_type(value)), 'null')
    END AS json_type,
    count(*) AS messages, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM fields
GROUP BY ALL
