-- The games dimension after every successful request, each applied to the rows it could see.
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
seen AS (
    SELECT c.*, r.id, r.name, r.box_art_url, r.snapshot_datetime
    FROM covered c
    LEFT JOIN raw_games r ON r.process_date = c.process_date AND r.landed_at < c.requested_at
    QUALIFY row_number() OVER (
        PARTITION BY request_id, c.process_date, id ORDER BY snapshot_datetime DESC, arrival) = 1
),
succeeded AS (
    SELECT * FROM seen
    QUALIFY bool_and(split_part(snapshot_datetime, '_', 1) IS NOT DISTINCT FROM process_date)
        OVER (PARTITION BY request_id)
),
turns AS (
    SELECT game_id, name, box_art_url, last_updated_date, NULL AS request_id, 0 AS turn
    FROM games_dim
    UNION ALL
    SELECT id, name, box_art_url, process_date, request_id,
           dense_rank() OVER (ORDER BY requested_at, request_id, process_date)
    FROM succeeded
)
SELECT game_id,
       arg_max(name, turn) FILTER (name IS NOT NULL) AS name,
       arg_max(box_art_url, turn) FILTER (box_art_url IS NOT NULL) AS box_art_url,
       arg_max(last_updated_date, turn) AS last_updated_date,
       arg_max(request_id, turn) AS last_request_id
FROM turns
GROUP BY game_id
