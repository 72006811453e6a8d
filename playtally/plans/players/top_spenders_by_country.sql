SELECT country, row_number() OVER (PARTITION BY country ORDER BY revenue DESC, user_id)::INTEGER AS place,
       user_id, purchase_count, revenue
FROM (
    SELECT coalesce(c.country, 'Unknown') AS country, user_id, count(*) AS purchase_count,
           round(sum(purchase_value::DECIMAL(28, 8)), 2)::DOUBLE AS revenue
    FROM actions LEFT JOIN latest_countries c USING (user_id)
    WHERE user_id IS NOT NULL AND paid IS NOT NULL
    GROUP BY 1, 2
)
QUALIFY place <= 10
