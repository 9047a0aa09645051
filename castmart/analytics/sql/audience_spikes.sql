-- Observations with at least five times their streamer's median of the 168 hours before.
WITH observed AS (
    SELECT DISTINCT * FROM streams_fct WHERE stream_id IS NOT NULL
)
SELECT o.stream_id, o.snapshot_datetime, o.user_id, o.viewer_count,
       count(*) AS history_size, median(h.viewer_count) AS usual_viewers
FROM observed o
JOIN observed h
    ON h.user_id = o.user_id AND h.viewer_count IS NOT NULL
    AND h.snapshot_datetime < o.snapshot_datetime
    AND h.snapshot_datetime >= o.snapshot_datetime - INTERVAL 168 HOUR
WHERE o.viewer_count >= 50
GROUP BY o.stream_id, o.snapshot_datetime, o.user_id, o.viewer_count
HAVING history_size >= 5 AND o.viewer_count >= 5 * usual_viewers
