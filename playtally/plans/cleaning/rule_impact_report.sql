WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (ORDER BY rule_no) AS step FROM cleaning_rules
),
run AS (
    SELECT 0::BIGINT AS step, json_transform(doc, '"MAP(VARCHAR, VARCHAR)"') AS fields,
           false AS in_scope, NULL::VARCHAR AS before, NULL::VARCHAR AS after
    FROM raw_events WHERE readable
    UNION ALL
    SELECT step, map_concat(fields, MAP {field_name: after}), in_scope, before, after
    FROM (
        SELECT
            s.step, r.fields, s.field_name,
            coalesce(len(event_types), 0) = 0 OR list_contains(event_types, fields['event-type']) AS fires,
            fires AS in_scope,
            fields[field_name] AS before,
            CASE WHEN fires AND rule_type = 'uppercase' THEN upper(replace(fields[field_name], 'ß', 'SS'))
                 WHEN fires AND old_text IS NOT NULL THEN new_text
                 ELSE fields[field_name] END AS after
        FROM run r
        JOIN steps s ON s.step = r.step + 1
        LEFT JOIN rule_mappings m ON m.rule_no = s.rule_no AND old_text = fields[field_name]
    )
)
SELECT
    rule_no,
    count(*) FILTER (run.in_scope) AS in_scope,
    count(before) FILTER (run.in_scope) AS with_value,
    count(*) FILTER (before IS DISTINCT FROM after) AS changed
FROM steps LEFT JOIN run USING (step)
GROUP BY rule_no
