SELECT
    seq,
    event_type,
    if(event_type = 'match' AND duration IS NOT NULL, least(greatest(duration, 30), 300), duration) AS duration,
    if(event_type = 'match' AND game_tier IS NOT NULL, least(greatest(game_tier, 5), 10), game_tier) AS game_tier,
    upper(replace(platform, 'ß', 'SS')) AS platform
FROM raw_events
WHERE readable
