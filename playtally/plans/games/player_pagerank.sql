WITH RECURSIVE players AS (
    SELECT user_id, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses, count(*) OVER () AS n
    FROM (SELECT unnest([winner, loser]) AS user_id, unnest([true, false]) AS won FROM decided_matches)
    GROUP BY user_id
),
scores AS (
    SELECT 0 AS step, *, 1 / n AS score FROM players
    UNION ALL
    SELECT step + 1, user_id, wins, losses, n,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(losses = 0, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT winner, sum(score / losses) AS received FROM decided_matches JOIN scores ON user_id = loser GROUP BY 1
    ) ON winner = user_id
    WHERE step < 20
)
SELECT user_id, wins, losses, score FROM scores WHERE step = 20
