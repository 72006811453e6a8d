WITH seen AS (FROM match_sides WHERE user_id IS NOT NULL AND level IS NOT NULL AND event_time IS NOT NULL),
waits AS (
    SELECT r.user_id, r.level, min(epoch(s.event_time) - epoch(reached_at)) AS wait
    FROM (SELECT user_id, level, min(event_time) AS reached_at FROM seen GROUP BY ALL) r
    LEFT JOIN seen s ON s.user_id = r.user_id AND s.level > r.level AND s.event_time > reached_at
    GROUP BY ALL
)
SELECT level, count(*) AS players, count(wait) AS advanced, avg(wait) AS avg_seconds_to_advance
FROM waits
GROUP BY level
