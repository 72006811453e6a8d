WITH loaded AS (
    SELECT event_type, event_time, arrived_at >= TIMESTAMPTZ '2025-04-06 00:00:00+00' AS widened,
           if(widened, doc ->> '/campaign', NULL) AS campaign, if(widened, a_level, NULL) AS stored_level
    FROM clean_events
)
SELECT event_type, timezone('UTC', event_time)::DATE AS event_date, campaign,
       count(*) AS events, count(stored_level) AS with_level, max(stored_level) AS max_level
FROM (FROM stored_events UNION ALL BY NAME FROM loaded)
GROUP BY ALL
