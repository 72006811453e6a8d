SELECT event_type, timezone('UTC', event_time)::DATE AS event_date, country, platform, count(*) AS events,
       count(DISTINCT user_id) AS distinct_users, sum(purchase_value) AS revenue
FROM cleaned_events
GROUP BY ALL
