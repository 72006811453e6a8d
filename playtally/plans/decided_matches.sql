-- The stored matches between two different players, one of whom won.
SELECT user_a, user_b, winner, event_time, event_date, if(winner = user_a, user_b, user_a) AS loser
FROM actions
WHERE event_type = 'match' AND user_a <> user_b AND winner IN (user_a, user_b)
