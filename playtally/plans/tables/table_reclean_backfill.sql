WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (ORDER BY rule_no) AS step FROM cleaning_rules
),
run AS (
    SELECT 0::BIGINT AS step, event_type, field, original, original AS value, count(*) AS copies
    FROM (
        SELECT event_type, unnest(['country', 'platform', 'product-id']) AS field,
               unnest([country, platform, product_id]) AS original
        FROM stored_events
    )
    GROUP BY ALL
    UNION ALL
    SELECT s.step, event_type, field, original, CASE
        WHEN field <> field_name THEN value
        WHEN len(event_types) > 0 AND list_contains(event_types, event_type) IS NOT TRUE THEN value
        WHEN rule_type = 'uppercase' THEN upper(replace(value, 'ß', 'SS'))
        ELSE if(old_text IS NULL, value, new_text)
    END, copies
    FROM run r
    JOIN steps s ON s.step = r.step + 1
    LEFT JOIN rule_mappings m ON m.rule_no = s.rule_no AND old_text = value
)
SELECT field AS field_name, original AS old_text, value AS new_text, sum(copies)::BIGINT AS rows_changed
FROM run
WHERE step = (SELECT max(step) FROM steps) AND original IS DISTINCT FROM value
GROUP BY ALL
