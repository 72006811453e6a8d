SELECT user_id, country, time_bucket(INTERVAL 1 MINUTE, arrived_at, 'UTC') AS batch_minute, seq
FROM clean_events
WHERE event_type = 'init' AND user_id IS NOT NULL AND country IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_minute DESC, event_time DESC NULLS LAST, seq DESC) = 1
