-- Both dimensions with a row for every key of the facts, named from the latest raw values.
WITH stored AS (
    SELECT 'games_dim' AS table_name, game_id AS id, name AS label, box_art_url AS detail,
           last_updated_date
    FROM games_dim
    UNION ALL
    SELECT 'streamers_dim', user_id, user_name, user_login, last_updated_date FROM streamers_dim
),
used AS (
    SELECT table_name, id, max(snapshot_date)::VARCHAR AS last_day
    FROM (
        SELECT unnest(['games_dim', 'streamers_dim']) AS table_name,
               unnest([game_id, user_id]) AS id, snapshot_date
        FROM streams_fct
    )
    WHERE id <> ''
    GROUP BY table_name, id
),
listed AS (
    SELECT table_name, id,
           first(label ORDER BY stamp DESC, arrival) FILTER (label IS NOT NULL) AS label,
           first(detail ORDER BY stamp DESC, arrival) FILTER (detail IS NOT NULL) AS detail
    FROM (
        SELECT 'games_dim', id, name, box_art_url, snapshot_datetime, arrival FROM raw_games
        UNION ALL
        SELECT 'streamers_dim', user_id, user_name, user_login, snapshot_datetime, arrival
        FROM raw_streams
    ) AS listings (table_name, id, label, detail, stamp, arrival)
    GROUP BY table_name, id
)
SELECT *, false AS added FROM stored
UNION ALL
SELECT table_name, id, label, detail, last_day, true
FROM (SELECT * FROM used ANTI JOIN stored USING (table_name, id))
LEFT JOIN listed USING (table_name, id)
