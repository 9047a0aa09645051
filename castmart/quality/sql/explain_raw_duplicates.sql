-- Streams listed more than once in a snapshot. Values are wrapped in lists so that null counts as
-- one.
SELECT process_date, id, snapshot_datetime, count(*) AS copies, min(arrival) AS kept_arrival,
       first(viewer_count ORDER BY arrival) AS kept_viewers,
       min(viewer_count) AS min_viewers, max(viewer_count) AS max_viewers,
       concat_ws(',',
           CASE WHEN count(DISTINCT [game_id]) > 1 THEN 'game_id' END,
           CASE WHEN count(DISTINCT [title]) > 1 THEN 'title' END,
           CASE WHEN count(DISTINCT [user_id]) > 1 THEN 'user_id' END,
           CASE WHEN count(DISTINCT [user_login]) > 1 THEN 'user_login' END,
           CASE WHEN count(DISTINCT [user_name]) > 1 THEN 'user_name' END,
           CASE WHEN count(DISTINCT [viewer_count]) > 1 THEN 'viewer_count' END
       ) AS differing_columns
FROM raw_streams
GROUP BY process_date, id, snapshot_datetime
HAVING count(*) > 1
