SELECT coalesce(c.country, 'Unknown') AS country, count(*) AS match_count
FROM actions LEFT JOIN saved_countries c ON c.user_id = actor
WHERE event_type = 'match'
GROUP BY 1
ORDER BY 1
