-- The days of each request, with the raw rows that had landed when it was made.
WITH bounds AS (
    SELECT request_id, requested_at, start_date IS NULL OR end_date IS NULL AS scheduled,
           CASE WHEN scheduled THEN requested_at::DATE - 2
                WHEN regexp_full_match(start_date, '\d{8}')
                THEN try_strptime(start_date, '%Y%m%d')::DATE END AS first_day,
           CASE WHEN scheduled THEN requested_at::DATE - 2
                WHEN regexp_full_match(end_date, '\d{8}')
                THEN try_strptime(end_date, '%Y%m%d')::DATE END AS last_day
    FROM load_requests
),
covered AS (
    SELECT request_id, requested_at,
           strftime(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)), '%Y%m%d')
               AS process_date
    FROM bounds
    WHERE first_day <= last_day
),
counted AS (
    SELECT request_id, process_date,
           (SELECT count(*) FROM raw_games r
            WHERE r.process_date = c.process_date AND r.landed_at < c.requested_at) AS game_rows,
           (SELECT count(*) FROM raw_streams r
            WHERE r.process_date = c.process_date AND r.landed_at < c.requested_at) AS stream_rows
    FROM covered c
)
SELECT request_id, process_date,
       CASE WHEN game_rows = 0 OR stream_rows = 0 THEN 'missing' ELSE 'ready' END AS status,
       game_rows, stream_rows
FROM counted
UNION ALL
SELECT request_id, NULL, CASE WHEN last_day < first_day THEN 'reversed' ELSE 'bad_bounds' END,
       NULL, NULL
FROM bounds
WHERE (first_day <= last_day) IS NOT TRUE
