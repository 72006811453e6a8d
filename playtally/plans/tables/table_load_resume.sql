SELECT event_type, timezone('UTC', event_time)::DATE AS event_date, count(*) AS events, sum(purchase_value) AS revenue
FROM (FROM stored_events UNION ALL BY NAME FROM clean_events)
GROUP BY ALL
