SELECT count(*) AS row_count FROM stored_events
