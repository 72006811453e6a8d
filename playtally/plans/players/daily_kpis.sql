SELECT
    event_date,
    count(DISTINCT actor) AS active_users,
    count(DISTINCT actor) FILTER (event_date = first_date) AS new_users,
    count(DISTINCT actor) FILTER (event_type = 'in-app-purchase') AS paying_users,
    count(*) FILTER (event_type = 'init') AS init_count,
    count(*) FILTER (event_type = 'match') AS match_count,
    count(*) FILTER (event_type = 'in-app-purchase') AS purchase_count,
    coalesce(sum(paid), 0) AS revenue,
    revenue / nullif(active_users, 0) AS revenue_per_user,
    revenue / nullif(paying_users, 0) AS revenue_per_payer
FROM (SELECT *, min(event_date) OVER (PARTITION BY actor) AS first_date FROM actions WHERE event_time IS NOT NULL)
GROUP BY event_date
