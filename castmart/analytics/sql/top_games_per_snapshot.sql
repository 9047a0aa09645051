-- The ten most watched games of every snapshot, with their share and previous place.
WITH observed AS (
    SELECT DISTINCT * FROM streams_fct WHERE stream_id IS NOT NULL
),
totals AS (
    SELECT snapshot_datetime, game_id, coalesce(sum(viewer_count), 0)::BIGINT AS viewers,
           count(*) AS live_streams
    FROM observed
    WHERE game_id <> ''
    GROUP BY snapshot_datetime, game_id
),
chart AS (
    SELECT *, (row_number() OVER (together ORDER BY viewers DESC, game_id))::INTEGER AS place,
           viewers / nullif(sum(viewers) OVER together, 0) AS viewer_share,
           dense_rank() OVER (ORDER BY snapshot_datetime) AS edition
    FROM totals
    WINDOW together AS (PARTITION BY snapshot_datetime)
)
SELECT c.snapshot_datetime, c.place, c.game_id, g.name AS game_name, c.viewers, c.live_streams,
       c.viewer_share, p.place AS previous_place
FROM chart c
LEFT JOIN chart p ON p.game_id = c.game_id AND p.edition = c.edition - 1
LEFT JOIN games_dim g ON g.game_id = c.game_id
WHERE c.place <= 10
