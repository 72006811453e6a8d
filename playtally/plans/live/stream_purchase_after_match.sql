SELECT p.seq, p.user_id, p.purchase_value, m.seq AS match_seq,
       (epoch(p.event_time) - epoch(m.event_time))::BIGINT AS seconds_after, m.winner = p.user_id AS won
FROM timely_events p
LEFT JOIN (SELECT *, unnest([user_a, user_b]) AS player FROM timely_events WHERE event_type = 'match') m
    ON m.player = p.user_id AND epoch(p.event_time) - epoch(m.event_time) BETWEEN 0 AND 300
WHERE p.event_type = 'in-app-purchase'
QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY m.event_time DESC, m.seq DESC) = 1
