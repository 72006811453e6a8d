SELECT
    game_tier,
    count(*) AS match_count,
    list_unique(flatten(list([user_a, user_b])))::BIGINT AS players,
    avg(duration) FILTER (duration >= 0) AS avg_duration,
    quantile_disc(duration, 0.5) FILTER (duration >= 0) AS median_duration,
    quantile_disc(duration, 0.95) FILTER (duration >= 0) AS p95_duration,
    avg((winner = user_a)::INTEGER) FILTER (user_a <> user_b AND winner IN (user_a, user_b)) AS a_win_rate
FROM stored_events
WHERE event_type = 'match'
GROUP BY game_tier
