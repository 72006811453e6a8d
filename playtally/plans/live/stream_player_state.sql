SELECT user_id, event_time, coin_balance, level, device, platform, count(*) OVER (PARTITION BY user_id) AS observations
FROM match_sides
WHERE user_id IS NOT NULL AND coin_balance IS NOT NULL AND level IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, seq DESC, side DESC) = 1
