SELECT
    time_bucket(INTERVAL 1 MINUTE, event_time, 'UTC') AS event_minute,
    count(*) FILTER (event_type = 'in-app-purchase') AS purchase_count,
    if(purchase_count = 0, 0, sum(paid)) AS total_revenue,
    count(DISTINCT actor) AS distinct_users
FROM timely_events
WHERE event_type IN ('init', 'match', 'in-app-purchase')
GROUP BY event_minute
