-- Changes of game, title and language between a broadcast's kept rows at most 48 hours apart.
WITH accepted AS (
    SELECT *, strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ') AS seen_at
    FROM raw_streams
    WHERE id IS NOT NULL AND landed_at <= seen_at + INTERVAL 48 HOUR
),
kept AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY id, seen_at ORDER BY landed_at, arrival) = 1
),
cells AS (
    SELECT id, seen_at, unnest(['game_id', 'title', 'language']) AS changed_column,
           unnest([game_id, title, language]) AS new_value
    FROM kept
)
SELECT id AS stream_id, seen_at AS snapshot_datetime, changed_column,
       lag(new_value) OVER w AS old_value, new_value
FROM cells
WINDOW w AS (PARTITION BY id, changed_column ORDER BY seen_at)
QUALIFY seen_at <= lag(seen_at) OVER w + INTERVAL 48 HOUR AND old_value IS DISTINCT FROM new_value
