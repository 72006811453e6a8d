WITH weekly AS (
    SELECT *, date_trunc('week', timezone('UTC', event_time))::DATE AS week
    FROM actions WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM weekly WHERE event_type = 'init' GROUP BY user_id
)
SELECT *, sum(revenue) OVER (PARTITION BY cohort_week ORDER BY week_offset) / cohort_users AS cumulative_per_user
FROM (
    SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset, cohort_users,
           count(DISTINCT user_id) AS buyers, coalesce(sum(paid), 0) AS revenue
    FROM weekly JOIN cohorts USING (user_id)
    WHERE event_type = 'in-app-purchase' AND week >= cohort_week
    GROUP BY ALL
)
