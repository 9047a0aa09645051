-- Each game's latest whole row of each aligned day.
WITH kept_games AS (
    SELECT * FROM raw_games
    QUALIFY row_number() OVER (
        PARTITION BY process_date, id ORDER BY snapshot_datetime DESC, arrival) = 1
),
daily_games AS (
    SELECT * FROM kept_games
    QUALIFY bool_and(split_part(snapshot_datetime, '_', 1) = process_date)
        OVER (PARTITION BY process_date)
)
SELECT id AS game_id, name, box_art_url, process_date AS snapshot_date FROM daily_games
