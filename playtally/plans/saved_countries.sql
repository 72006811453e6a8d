-- The saved lookup with one row per user.
SELECT user_id, max(country) AS country FROM known_users GROUP BY user_id
