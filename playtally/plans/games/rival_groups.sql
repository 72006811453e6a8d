WITH RECURSIVE arcs AS (
    SELECT player, rival, count(*) OVER (PARTITION BY player) AS degree, count(*) OVER (PARTITION BY rival) AS other
    FROM (
        SELECT unnest([user_a, user_b]) AS player, unnest([user_b, user_a]) AS rival, event_date
        FROM actions WHERE event_type = 'match' AND user_a <> user_b
    )
    GROUP BY player, rival HAVING count(DISTINCT event_date) >= 3
),
kept AS (SELECT player, rival FROM arcs WHERE degree <= 50 AND other <= 50),
reach AS (
    SELECT player, player AS origin FROM kept
    UNION
    SELECT rival, origin FROM reach JOIN kept USING (player) WHERE origin < rival
)
SELECT player AS user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, links
FROM (SELECT player, min(origin) AS group_id FROM reach GROUP BY player)
JOIN (SELECT player, count(*) AS links FROM kept GROUP BY player) USING (player)
