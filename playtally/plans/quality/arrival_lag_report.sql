SELECT arrival_hour, count(*) AS messages, count(*) - count(lag) AS untimed,
       count(*) FILTER (lag < 0) AS early, count(*) FILTER (lag > 600) AS late,
       quantile_disc(lag, 0.5) AS median_lag, quantile_disc(lag, 0.95) AS p95_lag, max(lag) AS max_lag
FROM (
    SELECT time_bucket(INTERVAL 1 HOUR, arrived_at, 'UTC') AS arrival_hour,
           (floor(epoch(arrived_at)) - epoch(event_time))::BIGINT AS lag
    FROM clean_events
)
GROUP BY arrival_hour
