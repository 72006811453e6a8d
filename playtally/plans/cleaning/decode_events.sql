SELECT * EXCLUDE (arrived_at, payload, doc, actor, paid) FROM raw_events
