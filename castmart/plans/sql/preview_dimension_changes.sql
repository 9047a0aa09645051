-- Each game's stored values beside those that an upsert of every aligned day would leave.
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
),
listed AS (
    SELECT id, max(process_date) AS last_day FROM daily_games GROUP BY id
)
SELECT n.game_id,
       CASE WHEN o.last_updated_date IS NULL THEN 'insert'
            WHEN l.last_day IS NULL THEN 'absent'
            WHEN o.name IS DISTINCT FROM n.name
                 OR o.box_art_url IS DISTINCT FROM n.box_art_url THEN 'update'
            ELSE 'same' END AS action,
       o.name AS old_name, n.name AS new_name,
       o.box_art_url AS old_box_art_url, n.box_art_url AS new_box_art_url,
       coalesce(l.last_day < o.last_updated_date, false) AS moves_back
FROM games n
LEFT JOIN games_dim o ON n.game_id IS NOT DISTINCT FROM o.game_id
LEFT JOIN listed l ON n.game_id IS NOT DISTINCT FROM l.id
