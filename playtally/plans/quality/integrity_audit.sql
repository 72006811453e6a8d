WITH inits AS (SELECT user_id AS known, min(seq) AS since FROM raw_events WHERE event_type = 'init' GROUP BY 1),
checks (check_name, event_type) AS (
    VALUES ('buyer_without_init', 'in-app-purchase'), ('user_a_without_init', 'match'),
           ('user_b_without_init', 'match'), ('same_players', 'match'), ('winner_not_player', 'match')
)
SELECT check_name, count(seq) AS checked, count(seq) FILTER (CASE check_name
    WHEN 'same_players' THEN user_a = user_b
    WHEN 'winner_not_player' THEN (winner = user_a OR winner = user_b) IS NOT TRUE
    ELSE (since < seq) IS NOT TRUE
END) AS breaches
FROM checks
LEFT JOIN raw_events USING (event_type)
LEFT JOIN inits ON known = if(check_name = 'user_b_without_init', user_b, actor)
GROUP BY check_name
