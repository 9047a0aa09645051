-- Daily and weekly active streamers, with each day's split into new, continuing and returning.
WITH activity AS (
    SELECT user_id, day, day - lag(day) OVER (PARTITION BY user_id ORDER BY day) AS pause
    FROM (
        SELECT DISTINCT user_id, snapshot_datetime::DATE AS day
        FROM streams_fct
        WHERE user_id IS NOT NULL
    )
),
calendar AS (
    SELECT unnest(generate_series(
        min(snapshot_datetime)::DATE, max(snapshot_datetime)::DATE, INTERVAL 1 DAY
    ))::DATE AS activity_date
    FROM streams_fct
)
SELECT activity_date, count(*) FILTER (day = activity_date) AS active,
       count(DISTINCT user_id) AS active_7d,
       count(*) FILTER (day = activity_date AND pause IS NULL) AS new_streamers,
       count(*) FILTER (day = activity_date AND pause <= 7) AS continuing_streamers,
       count(*) FILTER (day = activity_date AND pause > 7) AS returning_streamers
FROM calendar LEFT JOIN activity ON day BETWEEN activity_date - 6 AND activity_date
GROUP BY activity_date
