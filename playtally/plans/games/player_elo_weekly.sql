WITH RECURSIVE results AS (
    SELECT unnest([winner, loser]) AS player, unnest([loser, winner]) AS opponent, unnest([1, 0]) AS scored, week
    FROM (
        SELECT *, dense_rank() OVER (ORDER BY date_trunc('week', timezone('UTC', event_time))::DATE) AS week
        FROM decided_matches WHERE event_time IS NOT NULL
    )
),
ratings AS (
    SELECT DISTINCT 1::BIGINT AS week, player, 1500::DOUBLE AS rating FROM results
    UNION ALL
    SELECT week + 1, player, rating + coalesce(gain, 0)
    FROM ratings
    LEFT JOIN (
        SELECT r.player, least(32, 700 / count(*)) * sum(scored - 1 / (1 + 10 ** ((o.rating - p.rating) / 400))) AS gain
        FROM results r
        JOIN ratings p ON p.week = r.week AND p.player = r.player
        JOIN ratings o ON o.player = r.opponent
        GROUP BY r.player
    ) USING (player)
    WHERE week <= (SELECT max(week) FROM results)
)
SELECT player AS user_id, rating, match_count, weeks
FROM (SELECT player, arg_max(rating, week) AS rating FROM ratings GROUP BY player)
JOIN (SELECT player, count(*) AS match_count, count(DISTINCT week) AS weeks FROM results GROUP BY player) USING (player)
