SELECT p.*
FROM stored_events p
ANTI JOIN (FROM stored_events WHERE event_type = 'init') i
    ON i.user_id = p.user_id AND timezone('UTC', i.event_time)::DATE = timezone('UTC', p.event_time)::DATE
WHERE p.event_type = 'in-app-purchase'
