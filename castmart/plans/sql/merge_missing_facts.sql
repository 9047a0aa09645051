-- Per day, the stored rows and the raw observations that are and are not among them.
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
outcomes AS (
    SELECT snapshot_date, viewer_count, 'stored' AS outcome FROM streams_fct
    UNION ALL
    SELECT process_date::BIGINT, viewer_count,
           CASE WHEN EXISTS (
               SELECT 1 FROM streams_fct f
               WHERE f.stream_id IS NOT DISTINCT FROM l.id AND f.snapshot_datetime = l.snapshot_time
           ) THEN 'matched' ELSE 'inserted' END
    FROM loadable l
)
SELECT snapshot_date,
       count(*) FILTER (outcome = 'stored') AS stored_rows,
       count(*) FILTER (outcome = 'inserted') AS inserted_rows,
       count(*) FILTER (outcome = 'matched') AS matched_rows,
       coalesce(sum(viewer_count) FILTER (outcome <> 'matched'), 0)::BIGINT AS viewers
FROM outcomes
GROUP BY snapshot_date
