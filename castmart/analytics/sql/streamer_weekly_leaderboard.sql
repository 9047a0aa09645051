-- The hundred most watched streamers of each week and language.
WITH observed AS (
    SELECT DISTINCT * FROM streams_fct WHERE stream_id IS NOT NULL
),
totals AS (
    SELECT date_trunc('week', snapshot_datetime)::DATE AS week_start,
           nullif(lower(language), '') AS language, user_id,
           4 * coalesce(sum(viewer_count), 0)::BIGINT AS viewer_hours,
           max(viewer_count) AS peak_viewers, count(DISTINCT stream_id) AS broadcasts
    FROM observed
    WHERE user_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT week_start, language,
       (row_number() OVER (
           PARTITION BY week_start, language ORDER BY viewer_hours DESC, user_id
       ))::INTEGER AS place,
       user_id, user_name, viewer_hours, peak_viewers, broadcasts
FROM totals LEFT JOIN streamers_dim USING (user_id)
QUALIFY place <= 100
