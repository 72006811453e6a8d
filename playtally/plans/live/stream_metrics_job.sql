WITH batched AS (SELECT *, time_bucket(INTERVAL 1 MINUTE, arrived_at, 'UTC') AS batch_minute FROM clean_events),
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
SELECT batch_minute, 'totals' AS report, NULL::VARCHAR AS country,
       count(*) FILTER (event_type = 'in-app-purchase') AS purchase_count,
       if(purchase_count = 0, 0, sum(paid)) AS revenue,
       count(DISTINCT actor) AS distinct_users, NULL::BIGINT AS match_count
FROM located GROUP BY batch_minute
UNION ALL
SELECT batch_minute, 'revenue', country, NULL, sum(paid), NULL, NULL
FROM located WHERE event_type = 'in-app-purchase' GROUP BY batch_minute, country
UNION ALL
SELECT batch_minute, 'matches', country, NULL, NULL, NULL, count(*)
FROM located WHERE event_type = 'match' GROUP BY batch_minute, country
