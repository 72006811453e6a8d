WITH arrivals AS (SELECT floor(epoch(arrived_at) / 3600)::BIGINT AS hour_no, seq FROM raw_messages),
span AS (SELECT unnest(generate_series(min(hour_no), max(hour_no))) AS hour_no FROM arrivals),
counted AS (SELECT hour_no, count(seq) AS messages FROM span LEFT JOIN arrivals USING (hour_no) GROUP BY hour_no),
compared AS (
    SELECT *, median(messages) OVER (
        PARTITION BY hour_no % 24 ORDER BY hour_no RANGE BETWEEN 168 PRECEDING AND 24 PRECEDING
    )::DOUBLE AS usual_messages
    FROM counted
)
SELECT to_timestamp(hour_no * 3600) AS arrival_hour, messages, usual_messages,
       CASE WHEN abs(messages - usual_messages) <= 4 * sqrt(usual_messages + 1) THEN NULL
            WHEN messages * 1.5 < usual_messages THEN 'drop'
            WHEN messages > usual_messages * 1.5 THEN 'surge' END AS alert
FROM compared
