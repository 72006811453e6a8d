-- The measures and verdicts of the standard quality rules, as DuckDB SQL.
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents
),
windows AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, words[place : place + 7]) AS copies
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 6)) AS place FROM docs)
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered FROM windows WHERE copies > 1)
    GROUP BY doc_id
),
lines AS (
    SELECT doc_id, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS size, CASE
        WHEN size = 0 THEN NULL
        WHEN 100 * len(regexp_extract_all(line, '\|| [>»›→·•/] ')) > greatest(20 * size, 100) THEN 'navigation'
        WHEN size <= 30 AND regexp_matches(
            lower(line),
            'all rights reserved|cookie policy|enable javascript|licensed under|lorem ipsum|privacy policy|'
            || 'skip to content|spdx-license-identifier|subscribe to our newsletter|terms of service|terms of use|'
            || 'use of cookies|uses cookies'
        ) THEN 'boilerplate'
        WHEN NOT regexp_matches(line, '[.!?…]["''”’»)\]]*([\x20\x09-\x0D]|$)|[。！？؟।]')
            OR 100 * len(regexp_extract_all(line, '[!?#*$%&<>=~^]{2,}')) > greatest(30 * size, 100) THEN 'punctuation'
    END AS failed
    FROM (SELECT doc_id, unnest(string_split(body, chr(10))) AS line FROM docs)
),
judged AS (
    SELECT
        doc_id,
        count(*) FILTER (size > 0) - count(DISTINCT line) FILTER (size > 0) AS n_dup_lines,
        count(*) FILTER (failed = 'navigation') AS n_navigation_lines,
        count(*) FILTER (failed = 'boilerplate') AS n_boilerplate_lines,
        count(*) FILTER (failed = 'punctuation') AS n_punctuation_lines,
        sum(length(line)) AS line_chars,
        sum(if(failed IS NULL, 0, length(line)))::BIGINT AS lost_chars
    FROM lines
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed AND 2 * lost_chars <= line_chars AS kept,
    n_navigation_lines,
    n_boilerplate_lines,
    n_punctuation_lines,
    lost_chars
FROM docs JOIN judged USING (doc_id) LEFT JOIN repeats USING (doc_id)
