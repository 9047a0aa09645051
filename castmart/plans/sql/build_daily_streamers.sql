-- Each streamer's latest identity of each aligned day.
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
)
SELECT user_id, user_login, user_name, process_date AS snapshot_date FROM daily_streamers
