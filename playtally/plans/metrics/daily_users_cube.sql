SELECT grouping(event_date, country, platform)::INTEGER AS rolled_up, event_date AS date, country, platform,
       count(DISTINCT user_id) AS distinct_users
FROM actions
WHERE event_type = 'init'
GROUP BY CUBE (event_date, country, platform)
HAVING count(*) > 0
