SELECT event_type, user_id, country, platform, user_a, user_b, winner,
       game_tier, duration, purchase_value, product_id, event_time
FROM clean_events
