SELECT
    count(*) FILTER (event_type = 'in-app-purchase') AS purchase_count,
    if(purchase_count = 0, 0, sum(paid)) AS total_revenue,
    count(DISTINCT actor) AS distinct_users
FROM actions
