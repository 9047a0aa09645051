-- The first listing of each stream in each snapshot of each aligned day.
WITH kept_streams AS (
    SELECT * FROM raw_streams
    QUALIFY arrival = min(arrival) OVER (PARTITION BY process_date, id, snapshot_datetime)
),
daily_facts AS (
    SELECT * FROM kept_streams
    QUALIFY bool_and(split_part(snapshot_datetime, '_', 1) = process_date)
        OVER (PARTITION BY process_date)
)
SELECT id AS stream_id, user_id, game_id, process_date AS snapshot_date, snapshot_datetime,
       viewer_count, title, started_at, language,
       CASE WHEN tags IS NOT NULL THEN coalesce(list_aggregate(tags, 'string_agg', '|'), '')
       END AS tags_text,
       is_mature
FROM daily_facts
