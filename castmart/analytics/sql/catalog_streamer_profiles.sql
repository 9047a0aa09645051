-- Every known or observed streamer with their totals and the game that they were seen in most.
WITH observed AS (
    SELECT DISTINCT * FROM streams_fct WHERE stream_id IS NOT NULL
),
totals AS (
    SELECT user_id, count(DISTINCT stream_id) AS broadcasts, 4 * sum(viewer_count) AS viewer_hours,
           max(snapshot_datetime) AS last_seen
    FROM observed GROUP BY user_id
),
main AS (
    SELECT user_id, game_id FROM observed WHERE game_id <> ''
    GROUP BY user_id, game_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, game_id) = 1
)
SELECT user_id, user_login, user_name, coalesce(broadcasts, 0) AS broadcasts,
       coalesce(viewer_hours, 0)::BIGINT AS viewer_hours, last_seen,
       game_id AS main_game_id, name AS main_game_name
FROM streamers_dim
FULL JOIN totals USING (user_id)
LEFT JOIN main USING (user_id)
LEFT JOIN games_dim USING (game_id)
WHERE user_id IS NOT NULL
