SELECT country, count(*) AS messages, count(DISTINCT user_id) AS distinct_users,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM raw_events
WHERE event_type = 'init' AND country NOT IN ('PT', 'US', 'GB', 'DE', 'BR', 'FR', 'ES', 'IT', 'CA', 'AU')
GROUP BY country
