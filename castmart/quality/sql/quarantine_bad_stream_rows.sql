-- The raw stream rows that have a fault, with all their faults.
WITH timed AS (
    SELECT *,
           strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ') AS snapshot_time,
           try_cast(regexp_extract(started_at,
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?)'
               || '(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?$', 1) AS TIMESTAMP) AS start_time,
           coalesce(started_at, '') <> '' AND start_time IS NULL AS malformed
    FROM raw_streams
)
SELECT arrival, file_name, id, user_id, snapshot_datetime, started_at, concat_ws(',',
    CASE WHEN split_part(snapshot_datetime, '_', 1) <> process_date THEN 'off_day' END,
    CASE WHEN coalesce(id, '') = '' THEN 'no_stream_id' END,
    CASE WHEN coalesce(user_id, '') = '' THEN 'no_user_id' END,
    CASE WHEN malformed THEN 'bad_start' END
) AS reasons
FROM timed
WHERE reasons <> ''
