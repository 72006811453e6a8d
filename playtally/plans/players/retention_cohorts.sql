WITH cohorts AS (
    SELECT actor, min(event_date) AS cohort_date, count(*) OVER (PARTITION BY min(event_date)) AS cohort_users
    FROM actions WHERE event_type = 'init' AND actor IS NOT NULL AND event_time IS NOT NULL
    GROUP BY actor
)
SELECT cohort_date, (event_date - cohort_date)::INTEGER AS day_offset, cohort_users,
       count(DISTINCT actor) AS retained_users, retained_users / cohort_users AS retention
FROM actions JOIN cohorts USING (actor)
WHERE event_date >= cohort_date
GROUP BY 1, 2, 3
