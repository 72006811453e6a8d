SELECT event_type, timezone('UTC', event_time)::DATE AS event_date,
       CASE WHEN seq IS NULL AND event_date < DATE '2025-03-01' THEN DATE '2025-03-01'
            WHEN event_date < DATE '2025-03-08' THEN DATE '2025-03-08' END AS expired_by,
       count(*) AS events, sum(purchase_value) AS revenue
FROM (FROM stored_events UNION ALL BY NAME FROM clean_events)
GROUP BY ALL
