SELECT to_timestamp((floor(epoch(event_time) / 900) - back) * 900) AS window_start, product_id,
       count(*) AS purchase_count, sum(paid) AS revenue
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM timely_events WHERE event_type = 'in-app-purchase')
GROUP BY ALL
