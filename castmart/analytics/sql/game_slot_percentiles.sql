-- Exact interpolated percentiles of a stream's viewers per game and time slot.
WITH observed AS (
    SELECT DISTINCT * FROM streams_fct WHERE stream_id IS NOT NULL
)
SELECT game_id, (hour(snapshot_datetime) // 4 * 4)::INTEGER AS slot_hour,
       count(*) AS observations, avg(viewer_count) AS mean_viewers,
       quantile_cont(viewer_count, 0.5) AS p50, quantile_cont(viewer_count, 0.9) AS p90,
       quantile_cont(viewer_count, 0.99) AS p99
FROM observed
WHERE viewer_count IS NOT NULL AND game_id <> ''
GROUP BY game_id, slot_hour
