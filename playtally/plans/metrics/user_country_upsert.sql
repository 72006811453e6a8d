SELECT user_id, coalesce(n.country, s.country) AS country, s.country AS previous_country,
       CASE WHEN s.country IS NULL THEN 'inserted' WHEN n.country IS NULL THEN 'kept'
            WHEN n.country = s.country THEN 'confirmed' ELSE 'updated' END AS outcome
FROM saved_countries s
FULL JOIN (
    FROM clean_events
    WHERE event_type = 'init' AND user_id IS NOT NULL AND country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC NULLS LAST, seq DESC) = 1
) n USING (user_id)
