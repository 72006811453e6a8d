SELECT user_id, row_number() OVER stays AS version_no, country, valid_from, lead(valid_from) OVER stays AS valid_to
FROM (
    FROM (
        SELECT user_id, event_time AS valid_from, max(country) AS country
        FROM stored_events
        WHERE event_type = 'init' AND user_id IS NOT NULL AND country IS NOT NULL AND event_time IS NOT NULL
        GROUP BY ALL
    )
    QUALIFY country IS DISTINCT FROM lag(country) OVER (PARTITION BY user_id ORDER BY valid_from)
)
WINDOW stays AS (PARTITION BY user_id ORDER BY valid_from)
