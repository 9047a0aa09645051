-- The streamer dimension after every aligned day: the last non-null value per column.
WITH kept_streams AS (
    SELECT * FROM raw_streams
    QUALIFY arrival = min(arrival) OVER (PARTITION BY process_date, id, snapshot_datetime)
),
daily_facts AS (
    SELECT * FROM kept_streams
    QUALIFY bool_and(split_part(snapshot_datetime, '_', 1) = process_date)
        OVER (PARTITION BY process_date)
),
daily_streamers AS (
    SELECT * FROM daily_facts
    QUALIFY row_number() OVER (
        PARTITION BY process_date, user_id ORDER BY snapshot_datetime DESC, arrival) = 1
),
streamers AS (
    SELECT user_id,
           arg_max(user_login, turn) FILTER (user_login IS NOT NULL) AS user_login,
           arg_max(user_name, turn) FILTER (user_name IS NOT NULL) AS user_name,
           arg_max(last_updated_date, turn) AS last_updated_date
    FROM (
        SELECT user_id, user_login, user_name, last_updated_date, '' AS turn FROM streamers_dim
        UNION ALL
        SELECT user_id, user_login, user_name, process_date, process_date FROM daily_streamers
    )
    GROUP BY user_id
)
SELECT * FROM streamers
