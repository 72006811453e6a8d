SELECT country, round(sum(purchase_value::DECIMAL(28, 8)), 2)::DOUBLE AS revenue
FROM actions WHERE event_type = 'in-app-purchase'
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST
