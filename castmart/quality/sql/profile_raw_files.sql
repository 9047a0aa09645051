-- Nulls, empties and distinct values of each column of each raw stream file.
WITH cells AS (
    SELECT * FROM (
        SELECT file_name, id, user_id, user_login, user_name, game_id,
               viewer_count::VARCHAR AS viewer_count, title, started_at, language,
               CASE WHEN len(tags) = 0 THEN '' ELSE to_json(tags)::VARCHAR END AS tags,
               is_mature::VARCHAR AS is_mature
        FROM raw_streams
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        id, user_id, user_login, user_name, game_id, viewer_count, title, started_at, language,
        tags, is_mature
    ))
)
SELECT file_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count, count(DISTINCT cell) AS distinct_count,
       count(cell) = 0 AS absent
FROM cells
GROUP BY file_name, column_name
