WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, won) AS position
    FROM (SELECT unnest([winner, loser]) AS user_id, unnest([true, false]) AS won, event_time FROM decided_matches)
    WHERE event_time IS NOT NULL
),
streaks AS (
    SELECT user_id, won, count(*) AS length, max(position) AS ends_at
    FROM (SELECT *, position - row_number() OVER (PARTITION BY user_id, won ORDER BY position) AS streak FROM numbered)
    GROUP BY user_id, won, streak
)
SELECT user_id, sum(if(won, length, 0))::BIGINT AS wins, sum(if(won, 0, length))::BIGINT AS losses,
       max(if(won, length, 0)) AS longest_win_streak, max(if(won, 0, length)) AS longest_loss_streak,
       arg_max(if(won, length, -length), ends_at) AS current_streak
FROM streaks
GROUP BY user_id
