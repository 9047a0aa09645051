-- Each observation with the current record of its streamer and its game.
SELECT f.stream_id, f.snapshot_datetime, f.snapshot_date, f.user_id, s.user_login, s.user_name,
       f.game_id, g.name AS game_name, g.box_art_url,
       f.viewer_count, f.title, f.language, f.is_mature
FROM (SELECT DISTINCT * FROM streams_fct WHERE stream_id IS NOT NULL) f
LEFT JOIN streamers_dim s ON f.user_id = s.user_id
LEFT JOIN games_dim g ON f.game_id = g.game_id
