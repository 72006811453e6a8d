-- Every check of the wire format that a raw message fails.
WITH wire_format (event_types, key, types, required, minimum, max_length) AS (
    VALUES
        (['init', 'match', 'in-app-purchase'], 'event-type', ['VARCHAR'], true, NULL, NULL),
        (['init', 'match', 'in-app-purchase'], 'time', ['BIGINT'], true, 0, NULL),
        (['init', 'in-app-purchase'], 'user-id', ['VARCHAR', 'BIGINT'], true, 0, 50),
        (['init'], 'country', ['VARCHAR'], true, NULL, 100),
        (['init'], 'platform', ['VARCHAR'], true, NULL, 100),
        (['match'], 'user-a', ['VARCHAR'], true, NULL, 50),
        (['match'], 'user-b', ['VARCHAR'], true, NULL, 50),
        (['match'], 'winner', ['VARCHAR'], true, NULL, 50),
        (['match'], 'game-tier', ['BIGINT'], true, 5, NULL),
        (['match'], 'duration', ['BIGINT'], true, 0, NULL),
        (['match'], 'user-a-postmatch-info', ['OBJECT'], true, NULL, NULL),
        (['match'], 'user-b-postmatch-info', ['OBJECT'], false, NULL, NULL),
        (['in-app-purchase'], 'purchase_value', ['BIGINT', 'DOUBLE'], true, 0, NULL),
        (['in-app-purchase'], 'product-id', ['VARCHAR'], true, NULL, 100),
        (['postmatch'], 'coin-balance-after-match', ['BIGINT'], true, 0, NULL),
        (['postmatch'], 'level-after-match', ['BIGINT'], true, 0, NULL),
        (['postmatch'], 'device', ['VARCHAR'], true, NULL, 200),
        (['postmatch'], 'platform', ['VARCHAR'], true, NULL, 10)
),
listed AS (SELECT unnest(event_types) AS kind, * FROM wire_format),
typed AS (FROM raw_events WHERE event_type IN ('init', 'match', 'in-app-purchase')),
objects AS (
    SELECT seq, event_type AS kind, '' AS prefix, doc FROM typed
    UNION ALL
    SELECT seq, 'postmatch', key || '.', doc -> key
    FROM typed JOIN listed ON kind = event_type AND types = ['OBJECT']
    WHERE json_type(doc -> key) = 'OBJECT'
),
checked AS (
    SELECT seq, '$' AS field, 'malformed' AS check_name FROM raw_events WHERE NOT readable
    UNION ALL
    SELECT seq, 'event-type', if('event-type' IN json_keys(doc), 'enum', 'required')
    FROM raw_events ANTI JOIN typed USING (seq) WHERE readable
    UNION ALL
    SELECT seq, prefix || key, 'additionalProperties'
    FROM (SELECT *, unnest(json_keys(doc)) AS key FROM objects) ANTI JOIN listed USING (kind, key)
    UNION ALL
    SELECT seq, prefix || key, CASE
        WHEN key NOT IN json_keys(doc) THEN if(required, 'required', NULL)
        WHEN replace(json_type(doc, key), 'UBIGINT', 'BIGINT') NOT IN types THEN 'type'
        WHEN json_type(doc, key) <> 'VARCHAR' THEN if(try_cast(doc ->> key AS DOUBLE) < minimum, 'minimum', NULL)
        WHEN length(doc ->> key) < 1 THEN 'minLength'
        WHEN length(doc ->> key) > max_length THEN 'maxLength'
    END
    FROM objects JOIN listed USING (kind)
)
FROM checked WHERE check_name IS NOT NULL
