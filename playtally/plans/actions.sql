-- The stored events of the three known types, with their actor, UTC day and purchase value.
SELECT
    *,
    if(event_type = 'match', user_a, user_id) AS actor,
    timezone('UTC', event_time)::DATE AS event_date,
    if(event_type = 'in-app-purchase', purchase_value, NULL) AS paid
FROM stored_events
WHERE event_type IN ('init', 'match', 'in-app-purchase')
