-- Per day and form of start text, the kept rows and how far dropping the zone shifts them.
WITH kept AS (
    SELECT process_date, started_at, strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ') AS seen_at,
           regexp_extract(started_at,
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?)'
               || '(?:(Z)|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
               ['clock', 'utc', 'sign', 'hours', 'minutes']) AS parts
    FROM raw_streams
    QUALIFY arrival = min(arrival) OVER (PARTITION BY process_date, id, snapshot_datetime)
),
parsed AS (
    SELECT *, try_cast(parts.clock AS TIMESTAMP) AS start_time,
           60 * try_cast(parts.hours AS BIGINT) + try_cast(parts.minutes AS BIGINT) AS distance,
           CASE WHEN start_time IS NULL THEN NULL
                WHEN parts.sign = '-' THEN -distance
                ELSE coalesce(distance, 0) END AS shift
    FROM kept
),
judged AS (
    SELECT *, bool_and(strftime(seen_at, '%Y%m%d') = process_date
                       AND (start_time IS NOT NULL OR coalesce(started_at, '') = ''))
              OVER (PARTITION BY process_date) AS day_loads
    FROM parsed
)
SELECT process_date,
       CASE WHEN coalesce(started_at, '') = '' THEN 'unknown'
            WHEN start_time IS NULL THEN 'malformed'
            WHEN parts.sign <> '' THEN 'offset'
            WHEN parts.utc <> '' THEN 'utc'
            ELSE 'no_zone' END AS form,
       count(*) AS kept_rows, day_loads, count(*) FILTER (day_loads AND shift <> 0) AS shifted,
       max(abs(shift)) FILTER (day_loads) AS max_shift_minutes,
       count(*) FILTER (day_loads AND start_time > seen_at) AS stored_in_future,
       count(*) FILTER (day_loads AND start_time - to_minutes(shift) > seen_at) AS truly_in_future
FROM judged
GROUP BY process_date, form, day_loads
