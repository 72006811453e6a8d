WITH listed AS (SELECT user_id FROM erasure_requests WHERE user_id IS NOT NULL),
marked AS (
    SELECT *, (user_id IN (FROM listed) OR user_a IN (FROM listed) OR user_b IN (FROM listed)
               OR winner IN (FROM listed)) IS TRUE AS goes
    FROM stored_events
)
SELECT event_type, timezone('UTC', event_time)::DATE AS event_date, count(*) AS rows_before,
       count(*) FILTER (goes) AS erased, count(*) FILTER (NOT goes) AS rows_after,
       sum(purchase_value) FILTER (NOT goes) AS revenue_after
FROM marked
GROUP BY ALL
