WITH batched AS (SELECT *, time_bucket(INTERVAL 1 MINUTE, arrived_at, 'UTC') AS batch FROM clean_events),
first_inits AS (
    SELECT user_id, batch, country
    FROM batched
    WHERE event_type = 'init' AND user_id IS NOT NULL AND country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch, event_time DESC NULLS LAST, seq DESC) = 1
)
SELECT
    timezone('UTC', arrived_at)::DATE AS arrival_date,
    i.country,
    count(*) FILTER (event_type = 'in-app-purchase') AS purchase_count,
    sum(paid) AS revenue,
    count(*) FILTER (event_type = 'match') AS match_count
FROM batched e LEFT JOIN first_inits i ON i.user_id = e.actor
WHERE event_type IN ('match', 'in-app-purchase') AND (i.batch IS NULL OR i.batch > e.batch)
GROUP BY ALL
