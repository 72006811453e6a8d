SELECT coalesce(i.country, 'Unknown') AS country, count(*) AS match_count
FROM (FROM actions WHERE event_type = 'match') e
ASOF LEFT JOIN (
    SELECT user_id, event_time, max(country) AS country
    FROM actions WHERE event_type = 'init' AND country IS NOT NULL GROUP BY ALL
) i ON i.user_id = e.actor AND i.event_time <= e.event_time
GROUP BY 1
ORDER BY match_count DESC, 1
