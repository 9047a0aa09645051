-- Each game's daily streamers, hours watched, and peak and average concurrent viewers.
WITH observed AS (
    SELECT DISTINCT * FROM streams_fct WHERE stream_id IS NOT NULL
),
concurrent AS (
    SELECT *,
           sum(coalesce(viewer_count, 0)) OVER (PARTITION BY game_id, snapshot_datetime) AS at_once,
           count(DISTINCT snapshot_datetime) OVER (PARTITION BY snapshot_date) AS snapshots
    FROM observed
)
SELECT snapshot_date, c.game_id, g.name AS game_name,
       count(DISTINCT user_id) AS streamers, count(DISTINCT stream_id) AS broadcasts,
       4 * coalesce(sum(viewer_count), 0)::BIGINT AS viewer_hours,
       max(at_once)::BIGINT AS peak_viewers,
       coalesce(sum(viewer_count), 0) / max(snapshots) AS avg_viewers
FROM concurrent c LEFT JOIN games_dim g ON c.game_id = g.game_id
GROUP BY snapshot_date, c.game_id, g.name
