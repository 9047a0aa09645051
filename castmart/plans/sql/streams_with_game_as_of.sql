-- Each stream snapshot with the latest named listing of its game that is not after it.
WITH streams AS (
    SELECT id, game_id, strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ') AS seen_at
    FROM raw_streams
    WHERE id IS NOT NULL
    QUALIFY arrival = min(arrival) OVER (PARTITION BY id, snapshot_datetime)
),
listings AS (
    SELECT id, name, box_art_url, strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ') AS listed_at
    FROM raw_games
    WHERE name IS NOT NULL
    QUALIFY arrival = min(arrival) OVER (PARTITION BY id, snapshot_datetime)
)
SELECT s.id AS stream_id, s.seen_at AS snapshot_datetime, s.game_id,
       l.name AS game_name, l.box_art_url, l.listed_at
FROM streams s ASOF LEFT JOIN listings l ON s.game_id = l.id AND s.seen_at >= l.listed_at
