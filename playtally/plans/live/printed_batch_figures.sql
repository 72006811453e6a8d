WITH batched AS (SELECT *, time_bucket(INTERVAL 1 MINUTE, arrived_at, 'UTC') AS batch_minute FROM cleaned_events),
claims AS (
    SELECT user_id, batch_minute, country
    FROM batched
    WHERE event_type = 'init' AND user_id IS NOT NULL AND country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, batch_minute ORDER BY event_time DESC NULLS LAST, seq DESC) = 1
),
located AS (
    SELECT e.batch_minute, event_type, actor, paid, coalesce(c.country, 'Unknown') AS country
    FROM batched e ASOF LEFT JOIN claims c ON c.user_id = e.actor AND c.batch_minute <= e.batch_minute
)
SELECT
    batch_minute,
    row_number() OVER (ORDER BY batch_minute) AS position,
    count(*) FILTER (event_type = 'in-app-purchase') AS purchase_count,
    if(purchase_count = 0, 0, sum(paid)) AS total_revenue,
    count(DISTINCT actor) AS distinct_users,
    count(DISTINCT country) FILTER (event_type = 'in-app-purchase') AS revenue_lines,
    count(DISTINCT country) FILTER (event_type = 'match') AS match_lines
FROM located
GROUP BY batch_minute
