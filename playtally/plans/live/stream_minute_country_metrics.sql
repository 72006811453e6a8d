SELECT
    time_bucket(INTERVAL 1 MINUTE, event_time, 'UTC') AS event_minute,
    coalesce(c.country, 'Unknown') AS country,
    count(*) FILTER (event_type = 'in-app-purchase') AS purchase_count,
    sum(paid) AS revenue,
    count(*) FILTER (event_type = 'match') AS match_count
FROM timely_events LEFT JOIN saved_countries c ON c.user_id = actor
WHERE event_type IN ('match', 'in-app-purchase')
GROUP BY 1, 2
