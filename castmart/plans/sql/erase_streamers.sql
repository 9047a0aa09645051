-- Each table's days before and after the requested streamers are removed.
WITH daily_facts AS (
    SELECT * FROM raw_streams
    QUALIFY arrival = min(arrival) OVER (PARTITION BY process_date, id, snapshot_datetime)
        AND bool_and(split_part(snapshot_datetime, '_', 1) = process_date)
            OVER (PARTITION BY process_date)
),
stored AS (
    SELECT 'raw_streams' AS table_name, process_date AS row_day, user_id, viewer_count
    FROM raw_streams
    UNION ALL SELECT 'daily_facts', process_date, user_id, viewer_count FROM daily_facts
    UNION ALL SELECT DISTINCT 'daily_streamers', process_date, user_id, 0 FROM daily_facts
    UNION ALL SELECT 'streams_fct', snapshot_date::VARCHAR, user_id, viewer_count FROM streams_fct
    UNION ALL SELECT 'streamers_dim', NULL, user_id, 0 FROM streamers_dim
),
judged AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM erasure_requests r WHERE r.user_id = stored.user_id AND r.user_id <> ''
    ) AS stays
    FROM stored
)
SELECT table_name, row_day, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
       count(DISTINCT user_id) FILTER (stays) AS streamers_after,
       coalesce(sum(viewer_count) FILTER (stays), 0)::BIGINT AS viewers_after,
       NOT bool_and(stays) AS rewritten
FROM judged
GROUP BY table_name, row_day
