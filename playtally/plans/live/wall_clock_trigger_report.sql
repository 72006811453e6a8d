WITH span AS (SELECT min(epoch_us(arrived_at)) AS earliest, max(epoch_us(arrived_at)) AS latest FROM clean_events),
batched AS (
    SELECT *, if(epoch_us(arrived_at) < earliest + (latest + 1 - earliest) // 2, 1, 2) AS stretch,
           dense_rank() OVER (ORDER BY stretch) AS trigger_no
    FROM clean_events, span
),
claims AS (
    SELECT user_id, trigger_no, country
    FROM batched
    WHERE event_type = 'init' AND user_id IS NOT NULL AND country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, trigger_no ORDER BY event_time DESC NULLS LAST, seq DESC) = 1
),
located AS (
    SELECT e.trigger_no, event_type, actor, paid, coalesce(c.country, 'Unknown') AS country
    FROM batched e ASOF LEFT JOIN claims c ON c.user_id = e.actor AND c.trigger_no <= e.trigger_no
)
SELECT trigger_no, 'totals' AS report, NULL::VARCHAR AS country,
       count(*) FILTER (event_type = 'in-app-purchase') AS purchase_count,
       if(purchase_count = 0, 0, sum(paid)) AS revenue,
       count(DISTINCT actor) AS distinct_users, NULL::BIGINT AS match_count
FROM located GROUP BY trigger_no
UNION ALL
SELECT trigger_no, 'revenue', country, NULL, sum(paid), NULL, NULL
FROM located WHERE event_type = 'in-app-purchase' GROUP BY trigger_no, country
UNION ALL
SELECT trigger_no, 'matches', country, NULL, NULL, NULL, count(*)
FROM located WHERE event_type = 'match' GROUP BY trigger_no, country
