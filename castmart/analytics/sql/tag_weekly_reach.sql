-- Each tag's weekly streamers, hours watched and share of the audience.
WITH observed AS (
    SELECT DISTINCT * FROM streams_fct WHERE stream_id IS NOT NULL
),
dated AS (
    SELECT *, date_trunc('week', snapshot_datetime)::DATE AS week_start,
           sum(viewer_count) OVER (PARTITION BY date_trunc('week', snapshot_datetime)) AS whole
    FROM observed
),
tagged AS (
    SELECT DISTINCT stream_id, snapshot_datetime, week_start, user_id, viewer_count, whole,
           lower(trim(unnest(tags), ' ')) AS tag
    FROM dated
)
SELECT week_start, tag, count(*) AS observations, count(DISTINCT user_id) AS streamers,
       4 * coalesce(sum(viewer_count), 0)::BIGINT AS viewer_hours,
       coalesce(sum(viewer_count), 0) / nullif(max(whole), 0) AS viewer_share
FROM tagged
WHERE tag <> ''
GROUP BY week_start, tag
