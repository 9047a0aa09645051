-- Each game's versions of name and picture; a null never replaces a known value.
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
states AS (
    SELECT d.id, d.process_date,
           arg_max(e.name, e.process_date) FILTER (e.name IS NOT NULL) AS name,
           arg_max(e.box_art_url, e.process_date) FILTER (e.box_art_url IS NOT NULL) AS box_art_url
    FROM daily_games d JOIN daily_games e ON e.id = d.id AND e.process_date <= d.process_date
    GROUP BY d.id, d.process_date
),
changes AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY id ORDER BY process_date)
    QUALIFY row_number() OVER w = 1
        OR name IS DISTINCT FROM lag(name) OVER w
        OR box_art_url IS DISTINCT FROM lag(box_art_url) OVER w
)
SELECT id AS game_id, (row_number() OVER w)::INTEGER AS version, name, box_art_url,
       process_date AS valid_from, lead(process_date) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY id ORDER BY process_date)
