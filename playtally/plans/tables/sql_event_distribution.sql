SELECT event_type, count(*) AS events FROM stored_events GROUP BY ALL
