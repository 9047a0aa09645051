-- Each broadcast's unbroken stretches of one game.
WITH observed AS (
    SELECT DISTINCT * FROM streams_fct WHERE stream_id IS NOT NULL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY stream_id ORDER BY snapshot_datetime)
        - row_number() OVER (PARTITION BY stream_id, game_id ORDER BY snapshot_datetime) AS run
    FROM observed
)
SELECT stream_id,
       (row_number() OVER (PARTITION BY stream_id ORDER BY min(snapshot_datetime)))::INTEGER
           AS segment_number,
       game_id, min(snapshot_datetime) AS first_seen, max(snapshot_datetime) AS last_seen,
       count(*) AS observations,
       first(viewer_count ORDER BY snapshot_datetime) AS first_viewers,
       last(viewer_count ORDER BY snapshot_datetime) AS last_viewers
FROM runs
GROUP BY stream_id, game_id, run
