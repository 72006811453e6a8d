WITH active AS (SELECT DISTINCT actor, event_date FROM actions WHERE actor IS NOT NULL AND event_date IS NOT NULL)
SELECT
    d.event_date,
    count(DISTINCT actor) FILTER (a.event_date = d.event_date) AS users_1d,
    count(DISTINCT actor) FILTER (a.event_date > d.event_date - 7) AS users_7d,
    count(DISTINCT actor) AS users_30d,
    users_1d / users_30d AS stickiness
FROM (SELECT DISTINCT event_date FROM active) d
JOIN active a ON a.event_date BETWEEN d.event_date - 29 AND d.event_date
GROUP BY d.event_date
