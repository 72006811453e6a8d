WITH marked AS (
    SELECT *, epoch(event_time) - lag(epoch(event_time)) OVER (PARTITION BY actor ORDER BY event_time) AS pause
    FROM timely_events WHERE actor IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY actor ORDER BY event_time) AS session FROM marked
)
SELECT actor AS user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(*) FILTER (event_type = 'match') AS match_count,
       count(*) FILTER (event_type = 'in-app-purchase') AS purchase_count, coalesce(sum(paid), 0) AS revenue
FROM numbered
GROUP BY actor, session
