-- Each streamer's versions of login and display name; a null never replaces a known value.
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
states AS (
    SELECT d.user_id, d.process_date,
           arg_max(e.user_login, e.process_date) FILTER (e.user_login IS NOT NULL) AS user_login,
           arg_max(e.user_name, e.process_date) FILTER (e.user_name IS NOT NULL) AS user_name
    FROM daily_streamers d
    JOIN daily_streamers e ON e.user_id = d.user_id AND e.process_date <= d.process_date
    GROUP BY d.user_id, d.process_date
),
changes AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY user_id ORDER BY process_date)
    QUALIFY row_number() OVER w = 1
        OR user_login IS DISTINCT FROM lag(user_login) OVER w
        OR user_name IS DISTINCT FROM lag(user_name) OVER w
)
SELECT user_id, (row_number() OVER w)::INTEGER AS version, user_login, user_name,
       process_date AS valid_from, lead(process_date) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY user_id ORDER BY process_date)
