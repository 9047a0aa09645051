-- The stored facts plus the typed rows of every day that is aligned and has sound start times.
WITH kept_streams AS (
    SELECT * FROM raw_streams
    QUALIFY arrival = min(arrival) OVER (PARTITION BY process_date, id, snapshot_datetime)
),
daily_facts AS (
    SELECT * FROM kept_streams
    QUALIFY bool_and(split_part(snapshot_datetime, '_', 1) = process_date)
        OVER (PARTITION BY process_date)
),
timed AS (
    SELECT *,
           strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ') AS snapshot_time,
           try_cast(regexp_extract(started_at,
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?)'
               || '(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?$', 1) AS TIMESTAMP) AS start_time,
           coalesce(started_at, '') <> '' AND start_time IS NULL AS malformed
    FROM daily_facts
),
loadable AS (
    SELECT * FROM timed QUALIFY NOT bool_or(malformed) OVER (PARTITION BY process_date)
),
facts AS (
    SELECT stream_id, user_id, game_id, snapshot_date, snapshot_datetime, viewer_count, title,
           started_at, language, tags, is_mature
    FROM streams_fct
    UNION ALL
    SELECT id, user_id, game_id, process_date::BIGINT, snapshot_time, viewer_count, title,
           start_time, language, tags, is_mature
    FROM loadable
)
SELECT stream_id, user_id, game_id, snapshot_date, snapshot_datetime, viewer_count, title,
       started_at, language,
       CASE WHEN tags IS NOT NULL THEN coalesce(list_aggregate(tags, 'string_agg', '|'), '')
       END AS tags_text,
       is_mature
FROM facts
