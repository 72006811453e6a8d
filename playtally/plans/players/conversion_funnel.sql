WITH entries AS (
    SELECT user_id, platform, event_time AS entered_at
    FROM actions WHERE event_type = 'init' AND user_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time, platform DESC NULLS LAST) = 1
),
plays AS (
    SELECT user_id, min(event_time) AS played_at
    FROM (SELECT unnest([user_a, user_b]) AS user_id, event_time FROM actions WHERE event_type = 'match')
    JOIN entries USING (user_id)
    WHERE event_time >= entered_at GROUP BY user_id
),
buys AS (
    SELECT user_id, min(event_time) AS bought_at
    FROM actions JOIN plays USING (user_id)
    WHERE event_type = 'in-app-purchase' AND event_time >= played_at GROUP BY user_id
)
SELECT platform, count(*) AS entered, count(played_at) AS played, count(bought_at) AS bought,
       avg(epoch(bought_at) - epoch(entered_at)) AS avg_seconds_to_buy
FROM entries LEFT JOIN plays USING (user_id) LEFT JOIN buys USING (user_id)
GROUP BY platform
