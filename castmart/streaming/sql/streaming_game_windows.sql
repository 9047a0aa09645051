-- Each game's audience in 24-hour windows that start every 4 hours.
WITH accepted AS (
    SELECT *, strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ') AS seen_at
    FROM raw_streams
    WHERE id IS NOT NULL AND landed_at <= seen_at + INTERVAL 48 HOUR
),
kept AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY id, seen_at ORDER BY landed_at, arrival) = 1
),
windowed AS (
    SELECT *, time_bucket(INTERVAL 4 HOUR, seen_at) - to_hours(unnest(range(0, 24, 4)))
        AS window_start
    FROM kept
)
SELECT window_start, game_id, count(*) AS observations,
       4 * coalesce(sum(viewer_count), 0)::BIGINT AS viewer_hours,
       max(viewer_count) AS top_stream_viewers
FROM windowed
GROUP BY window_start, game_id
