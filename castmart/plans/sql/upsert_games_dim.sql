-- The games dimension after every aligned day: the last non-null value per column.
WITH kept_games AS (
    SELECT * FROM raw_games
    QUALIFY row_number() OVER (
        PARTITION BY process_date, id ORDER BY snapshot_datetime DESC, arrival) = 1
),
daily_games AS (
    SELECT * FROM kept_games
    QUALIFY bool_and(split_part(snapshot_datetime, '_', 1) = process_date)
        OVER (PARTITION BY process_date)
),
games AS (
    SELECT game_id,
           arg_max(name, turn) FILTER (name IS NOT NULL) AS name,
           arg_max(box_art_url, turn) FILTER (box_art_url IS NOT NULL) AS box_art_url,
           arg_max(last_updated_date, turn) AS last_updated_date
    FROM (
        SELECT game_id, name, box_art_url, last_updated_date, '' AS turn FROM games_dim
        UNION ALL
        SELECT id, name, box_art_url, process_date, process_date FROM daily_games
    )
    GROUP BY game_id
)
SELECT * FROM games
