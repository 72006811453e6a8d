WITH replayed AS (
    SELECT event_type, user_id, country, platform, user_a, user_b, winner,
           game_tier, duration, purchase_value, product_id, event_time,
           arrived_at < TIMESTAMPTZ '2025-04-03 00:00:00+00' AS in_table, true AS in_replay
    FROM clean_events
),
copies AS (
    SELECT * EXCLUDE (in_table, in_replay), count(*) FILTER (in_table) AS had, count(*) FILTER (in_replay) AS sent
    FROM (FROM replayed UNION ALL SELECT *, true, false FROM stored_events)
    GROUP BY ALL
)
SELECT event_type, timezone('UTC', event_time)::DATE AS event_date, sum(had)::BIGINT AS rows_before,
       sum(greatest(sent - had, 0))::BIGINT AS inserted, sum(greatest(had, sent))::BIGINT AS rows_after
FROM copies
GROUP BY ALL
