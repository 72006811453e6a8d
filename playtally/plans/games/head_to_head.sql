SELECT least(user_a, user_b) AS user_low, greatest(user_a, user_b) AS user_high, count(*) AS match_count,
       count(*) FILTER (winner < loser) AS low_wins, count(*) FILTER (winner > loser) AS high_wins,
       greatest(low_wins, high_wins) / match_count AS one_sidedness,
       count(DISTINCT event_date) AS days_met, max(event_time) AS last_match
FROM decided_matches
GROUP BY 1, 2
