SELECT coalesce(a.country, 'Unknown') AS country_a, coalesce(b.country, 'Unknown') AS country_b,
       count(*) AS match_count,
       count(*) FILTER (user_a <> user_b AND winner = user_a) AS a_wins,
       count(*) FILTER (user_a <> user_b AND winner = user_b) AS b_wins
FROM stored_events
LEFT JOIN latest_countries a ON a.user_id = user_a
LEFT JOIN latest_countries b ON b.user_id = user_b
WHERE event_type = 'match'
GROUP BY ALL
