-- One row per broadcast with its length, audience and main game.
WITH observed AS (
    SELECT DISTINCT * FROM streams_fct WHERE stream_id IS NOT NULL
),
main_games AS (
    SELECT stream_id, game_id AS main_game_id
    FROM observed
    WHERE game_id <> ''
    GROUP BY stream_id, game_id
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY count(*) DESC, game_id) = 1
)
SELECT stream_id, last(user_id ORDER BY snapshot_datetime) AS user_id,
       min(started_at) AS started_at,
       min(snapshot_datetime) AS first_seen, max(snapshot_datetime) AS last_seen,
       count(*) AS observations,
       date_diff('second', date_trunc('second', min(started_at)),
                 date_trunc('second', max(snapshot_datetime))) AS live_seconds,
       max(viewer_count) AS peak_viewers, avg(viewer_count) AS avg_viewers, main_game_id,
       last(title ORDER BY snapshot_datetime) AS last_title
FROM observed LEFT JOIN main_games USING (stream_id)
GROUP BY stream_id, main_game_id
