WITH steps AS (
    SELECT unnest([event_time - to_seconds(duration), event_time]) AS instant, unnest([1, -1]) AS step
    FROM stored_events WHERE event_type = 'match' AND event_time IS NOT NULL AND duration BETWEEN 1 AND 86400
)
SELECT time_bucket(INTERVAL 1 HOUR, instant, 'UTC') AS start_hour, count(*) AS started,
       max(in_progress)::BIGINT AS peak_matches, first(instant ORDER BY in_progress DESC, instant) AS peak_at
FROM (SELECT *, sum(step) OVER (ORDER BY instant) AS in_progress FROM steps)
WHERE step = 1
GROUP BY start_hour
