-- The game and streamer keys that distinct facts use but the dimensions lack.
WITH facts AS (
    SELECT DISTINCT * FROM streams_fct
),
orphans AS (
    SELECT 'games_dim' AS table_name, game_id AS missing_id, viewer_count, snapshot_date
    FROM facts ANTI JOIN games_dim USING (game_id)
    UNION ALL
    SELECT 'streamers_dim', user_id, viewer_count, snapshot_date
    FROM facts ANTI JOIN streamers_dim USING (user_id)
)
SELECT table_name, missing_id, count(*) AS fact_rows,
       coalesce(sum(viewer_count), 0)::BIGINT AS viewers,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM orphans
WHERE missing_id <> ''
GROUP BY table_name, missing_id
