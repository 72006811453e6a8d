SELECT 'game_events' AS table_name, count(*) AS row_count FROM stored_events
