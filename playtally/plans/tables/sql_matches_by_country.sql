SELECT country, count(*) AS match_count
FROM actions WHERE event_type = 'match'
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST
