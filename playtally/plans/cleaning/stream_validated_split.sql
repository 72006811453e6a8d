SELECT seq, 'clean' AS outcome, event_type, user_id, country, platform, NULL::VARCHAR AS original_payload
FROM cleaned_events ANTI JOIN failed_checks USING (seq)
UNION ALL
SELECT seq, if(readable, 'invalid', 'malformed'), NULL, NULL, NULL, NULL, payload
FROM raw_events SEMI JOIN failed_checks USING (seq)
