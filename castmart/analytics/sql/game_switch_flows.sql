-- Mid-broadcast moves from one game to another and the audience they keep.
WITH observed AS (
    SELECT DISTINCT * FROM streams_fct WHERE stream_id IS NOT NULL
),
steps AS (
    SELECT stream_id, lag(game_id) OVER w AS from_game_id, game_id AS to_game_id,
           lag(viewer_count) OVER w AS earlier, viewer_count AS later
    FROM observed
    WINDOW w AS (PARTITION BY stream_id ORDER BY snapshot_datetime)
)
SELECT from_game_id, to_game_id, count(*) AS switches, count(DISTINCT stream_id) AS broadcasts,
       coalesce(sum(earlier) FILTER (later IS NOT NULL), 0)::BIGINT AS viewers_before,
       coalesce(sum(later) FILTER (earlier IS NOT NULL), 0)::BIGINT AS viewers_after,
       viewers_after / nullif(viewers_before, 0) AS kept_ratio
FROM steps
WHERE from_game_id <> '' AND to_game_id <> '' AND from_game_id <> to_game_id
GROUP BY from_game_id, to_game_id
