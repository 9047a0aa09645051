-- Each streamer's longest and current run of consecutive loaded days.
WITH activity AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date)
        - row_number() OVER (PARTITION BY user_id ORDER BY snapshot_date) AS run
    FROM (SELECT DISTINCT user_id, snapshot_date FROM streams_fct)
),
runs AS (
    SELECT user_id, count(*) AS length, min(snapshot_date) AS first_day,
           max(snapshot_date) AS last_day
    FROM activity
    WHERE user_id IS NOT NULL
    GROUP BY user_id, run
)
SELECT user_id, sum(length)::BIGINT AS active_days, count(*) AS streaks,
       max(length) AS longest_streak,
       first(first_day ORDER BY length DESC, first_day) AS longest_from,
       first(last_day ORDER BY length DESC, first_day) AS longest_to,
       coalesce(max(length) FILTER (last_day = (SELECT max(snapshot_date) FROM streams_fct)), 0)
           AS current_streak
FROM runs
GROUP BY user_id
