SELECT event_type, timezone('UTC', event_time)::DATE AS event_date, sum(copies)::BIGINT AS events,
       sum(copies - 1)::BIGINT AS surplus_events, max(copies) AS max_copies,
       coalesce(sum((copies - 1) * purchase_value), 0) AS surplus_revenue
FROM (SELECT *, count(*) AS copies FROM stored_events GROUP BY ALL)
GROUP BY ALL
