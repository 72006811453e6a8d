-- A topic's messages as typed columns. It is used as raw_events and as clean_events.
SELECT
    seq, arrived_at, payload, doc,
    doc IS NOT NULL AS readable,
    doc ->> '/event-type' AS event_type,
    doc ->> '/user-id' AS user_id,
    doc ->> '/country' AS country,
    doc ->> '/platform' AS platform,
    doc ->> '/user-a' AS user_a,
    doc ->> '/user-b' AS user_b,
    doc ->> '/winner' AS winner,
    if(json_type(doc, '/game-tier') LIKE '%BIGINT', try_cast(doc ->> '/game-tier' AS BIGINT), NULL) AS game_tier,
    if(json_type(doc, '/duration') LIKE '%BIGINT', try_cast(doc ->> '/duration' AS BIGINT), NULL) AS duration,
    if(json_type(doc, '/purchase_value') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
       try_cast(doc ->> '/purchase_value' AS DOUBLE), NULL) AS purchase_value,
    doc ->> '/product-id' AS product_id,
    to_timestamp(if(seconds BETWEEN 0 AND 253402300799, seconds, NULL)) AS event_time,
    if(json_type(a, '/coin-balance-after-match') LIKE '%BIGINT',
       try_cast(a ->> '/coin-balance-after-match' AS BIGINT), NULL) AS a_coin_balance,
    if(json_type(a, '/level-after-match') LIKE '%BIGINT',
       try_cast(a ->> '/level-after-match' AS BIGINT), NULL) AS a_level,
    a ->> '/device' AS a_device,
    a ->> '/platform' AS a_platform,
    if(json_type(b, '/coin-balance-after-match') LIKE '%BIGINT',
       try_cast(b ->> '/coin-balance-after-match' AS BIGINT), NULL) AS b_coin_balance,
    if(json_type(b, '/level-after-match') LIKE '%BIGINT',
       try_cast(b ->> '/level-after-match' AS BIGINT), NULL) AS b_level,
    b ->> '/device' AS b_device,
    b ->> '/platform' AS b_platform,
    CASE WHEN event_type IN ('init', 'in-app-purchase') THEN user_id
         WHEN event_type = 'match' THEN user_a END AS actor,
    if(event_type = 'in-app-purchase', purchase_value, NULL) AS paid
FROM (
    SELECT
        *,
        if(json_type(try_cast(payload AS JSON)) = 'OBJECT', try_cast(payload AS JSON), NULL) AS doc,
        doc -> '/user-a-postmatch-info' AS a,
        doc -> '/user-b-postmatch-info' AS b,
        if(json_type(doc, '/time') LIKE '%BIGINT', try_cast(doc ->> '/time' AS BIGINT), NULL) AS seconds
    FROM :topic
)
