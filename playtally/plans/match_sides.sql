-- Both sides of each match of the clean topic.
SELECT seq, 'a' AS side, user_a AS user_id, user_b AS opponent_id, winner = user_a AS won, game_tier,
       a_coin_balance AS coin_balance, a_level AS level, a_device AS device, a_platform AS platform, event_time
FROM clean_events WHERE event_type = 'match'
UNION ALL
SELECT seq, 'b', user_b, user_a, winner = user_b, game_tier,
       b_coin_balance, b_level, b_device, b_platform, event_time
FROM clean_events WHERE event_type = 'match'
