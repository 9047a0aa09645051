-- The latest value that a day knew for a key whose winning row of that day has null there,
-- unless the dimension has it or another loadable day brings it.
WITH kept_streams AS (
    SELECT * FROM raw_streams
    QUALIFY arrival = min(arrival) OVER (PARTITION BY process_date, id, snapshot_datetime)
),
cells AS (
    SELECT 'games_dim' AS table_name, id, process_date, snapshot_datetime, arrival,
           unnest(['name', 'box_art_url']) AS column_name, unnest([name, box_art_url]) AS cell
    FROM raw_games
    UNION ALL
    SELECT 'streamers_dim', user_id, process_date, snapshot_datetime, arrival,
           unnest(['user_login', 'user_name']), unnest([user_login, user_name])
    FROM kept_streams
),
days AS (
    SELECT table_name, id, process_date, column_name,
           first(cell ORDER BY snapshot_datetime DESC, arrival) AS winner,
           first(cell ORDER BY snapshot_datetime DESC, arrival) FILTER (cell IS NOT NULL) AS known
    FROM cells
    GROUP BY table_name, id, process_date, column_name
    QUALIFY bool_and(max(snapshot_datetime)[:8] = process_date
                     AND (table_name = 'games_dim' OR min(snapshot_datetime)[:8] = process_date))
        OVER (PARTITION BY table_name, process_date)
),
reached (table_name, id, column_name, known) AS (
    SELECT table_name, id, column_name, winner FROM days
    UNION SELECT 'games_dim', game_id, 'name', name FROM games_dim
    UNION SELECT 'games_dim', game_id, 'box_art_url', box_art_url FROM games_dim
    UNION SELECT 'streamers_dim', user_id, 'user_login', user_login FROM streamers_dim
    UNION SELECT 'streamers_dim', user_id, 'user_name', user_name FROM streamers_dim
)
SELECT table_name, id, process_date, column_name, known AS hidden_value
FROM days d
WHERE known IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM reached r
    WHERE r.table_name = d.table_name AND r.id IS NOT DISTINCT FROM d.id
      AND r.column_name = d.column_name AND r.known = d.known
)
