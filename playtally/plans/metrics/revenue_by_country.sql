SELECT coalesce(c.country, 'Unknown') AS country, sum(paid) AS revenue
FROM actions LEFT JOIN saved_countries c ON c.user_id = actor
WHERE event_type = 'in-app-purchase'
GROUP BY 1
ORDER BY 1
