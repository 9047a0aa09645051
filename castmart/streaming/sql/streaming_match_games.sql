-- Each kept stream row with the kept game row of the same snapshot.
WITH accepted_streams AS (
    SELECT *, strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ') AS seen_at
    FROM raw_streams
    WHERE id IS NOT NULL AND landed_at <= seen_at + INTERVAL 48 HOUR
),
streams AS (
    SELECT * FROM accepted_streams
    QUALIFY row_number() OVER (PARTITION BY id, seen_at ORDER BY landed_at, arrival) = 1
),
accepted_games AS (
    SELECT *, strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ') AS seen_at
    FROM raw_games
    WHERE id IS NOT NULL AND landed_at <= seen_at + INTERVAL 48 HOUR
),
games AS (
    SELECT * FROM accepted_games
    QUALIFY row_number() OVER (PARTITION BY id, seen_at ORDER BY landed_at, arrival) = 1
)
SELECT s.id AS stream_id, s.seen_at AS snapshot_datetime, s.game_id, s.viewer_count,
       g.id IS NOT NULL AS matched, g.name AS game_name
FROM streams s LEFT JOIN games g ON s.game_id = g.id AND s.seen_at = g.seen_at
