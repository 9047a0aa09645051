-- Each aligned day's games, from the rows that landed before the day closed.
WITH kept_games AS (
    SELECT * FROM raw_games
    WHERE landed_at < strptime(process_date, '%Y%m%d') + INTERVAL 2 DAY
    QUALIFY row_number() OVER (
        PARTITION BY process_date, id ORDER BY snapshot_datetime DESC, arrival) = 1
),
daily_games AS (
    SELECT * FROM kept_games
    QUALIFY bool_and(split_part(snapshot_datetime, '_', 1) = process_date)
        OVER (PARTITION BY process_date)
)
SELECT id AS game_id, name, box_art_url, process_date AS snapshot_date, snapshot_datetime
FROM daily_games
