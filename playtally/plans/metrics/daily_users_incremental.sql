SELECT timezone('UTC', event_time)::DATE AS date, country, platform, count(DISTINCT user_id) AS distinct_users,
       if(bool_or(seq IS NULL), count(DISTINCT user_id) FILTER (seq IS NULL), NULL) AS previous_users
FROM (FROM stored_events UNION ALL BY NAME FROM clean_events)
WHERE event_type = 'init'
GROUP BY ALL
