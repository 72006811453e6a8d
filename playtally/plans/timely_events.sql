-- The clean messages that arrived within ten minutes of their own time.
FROM clean_events WHERE abs(epoch_us(arrived_at) - epoch_us(event_time)) <= 600000000
