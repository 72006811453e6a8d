-- Each user's latest stored init that has a country.
SELECT user_id, country, event_time
FROM stored_events
WHERE event_type = 'init' AND user_id IS NOT NULL AND country IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC NULLS LAST, country DESC) = 1
