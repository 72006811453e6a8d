SELECT timezone('UTC', event_time)::DATE AS date, country, platform, count(DISTINCT user_id) AS distinct_users
FROM clean_events
WHERE event_type = 'init'
GROUP BY ALL
