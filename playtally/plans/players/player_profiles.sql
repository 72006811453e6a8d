SELECT
    player AS user_id,
    coalesce(c.country, 'Unknown') AS country,
    min(e.event_time) AS first_seen,
    max(e.event_time) AS last_seen,
    count(DISTINCT event_date) AS active_days,
    count(*) FILTER (event_type = 'init') AS init_count,
    count(*) FILTER (event_type = 'match') AS match_count,
    count(*) FILTER (event_type = 'match' AND winner = player) AS wins,
    count(*) FILTER (event_type = 'in-app-purchase') AS purchase_count,
    coalesce(sum(paid), 0) AS revenue
FROM (SELECT *, unnest(list_distinct(if(event_type = 'match', [user_a, user_b], [user_id]))) AS player FROM actions) e
LEFT JOIN latest_countries c ON c.user_id = player
WHERE player IS NOT NULL
GROUP BY 1, 2
