SELECT event_type, column_name, count(*) AS events, count(*) - count(value) AS nulls,
       count(*) FILTER (value = '') AS empties, count(DISTINCT value) AS distinct_values
FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (purchase_value + 0.0 AS purchase_value) FROM stored_events))
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE event_type)))
GROUP BY ALL
