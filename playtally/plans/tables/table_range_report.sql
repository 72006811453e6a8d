SELECT time_bucket(INTERVAL 1 HOUR, event_time, 'UTC') AS event_hour, count(*) AS purchase_count,
       count(DISTINCT user_id) AS buyers, sum(purchase_value) AS revenue
FROM stored_events
WHERE event_type = 'in-app-purchase'
  AND event_time >= TIMESTAMPTZ '2025-03-08 18:00:00+00' AND event_time < TIMESTAMPTZ '2025-03-11 06:00:00+00'
GROUP BY ALL
