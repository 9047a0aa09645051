-- The first row to land of each stream and snapshot, among rows at most 48 hours late.
WITH accepted AS (
    SELECT *, strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ') AS seen_at
    FROM raw_streams
    WHERE landed_at <= seen_at + INTERVAL 48 HOUR
),
kept AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY id, seen_at ORDER BY landed_at, arrival) = 1
)
SELECT id AS stream_id, seen_at AS snapshot_datetime, arrival, user_id, game_id, viewer_count
FROM kept
