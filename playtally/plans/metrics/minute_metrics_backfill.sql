SELECT
    time_bucket(INTERVAL 1 MINUTE, event_time, 'UTC') AS event_minute,
    count(*) FILTER (event_type = 'in-app-purchase') AS purchase_count,
    if(purchase_count = 0, 0, sum(paid)) AS total_revenue,
    count(DISTINCT actor) AS distinct_users,
    count(*) FILTER (event_type = 'match') AS match_count
FROM actions
WHERE event_time IS NOT NULL
GROUP BY event_minute
