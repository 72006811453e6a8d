SELECT timezone('UTC', event_time)::DATE AS event_date, game_tier, count(*) AS changes,
       sum(greatest(change, 0))::BIGINT AS coins_gained, sum(greatest(-change, 0))::BIGINT AS coins_lost
FROM (
    SELECT *, coin_balance - lag(coin_balance) OVER (PARTITION BY user_id ORDER BY event_time, seq, side) AS change
    FROM match_sides WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND coin_balance >= 0
)
WHERE change IS NOT NULL
GROUP BY ALL
