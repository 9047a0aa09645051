-- How many of each weekly cohort of first-seen streamers are active in each later week.
WITH activity AS (
    SELECT *, min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM (
        SELECT DISTINCT user_id, date_trunc('week', snapshot_datetime)::DATE AS monday
        FROM streams_fct
    )
),
cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size,
           unnest(generate_series(0, ((SELECT max(monday) FROM activity) - cohort_week) // 7))
               ::INTEGER AS weeks_later
    FROM activity
    WHERE user_id IS NOT NULL
    GROUP BY cohort_week
)
SELECT c.cohort_week, weeks_later, cohort_size, count(user_id) AS active,
       count(user_id) / cohort_size AS retention
FROM cohorts c
LEFT JOIN activity a
    ON a.cohort_week = c.cohort_week AND a.monday = c.cohort_week + 7 * weeks_later
GROUP BY c.cohort_week, weeks_later, cohort_size
