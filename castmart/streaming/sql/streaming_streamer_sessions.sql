-- Each streamer's runs of sightings that are at most 6 hours apart.
WITH accepted AS (
    SELECT *, strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ') AS seen_at
    FROM raw_streams
    WHERE user_id IS NOT NULL AND landed_at <= seen_at + INTERVAL 48 HOUR
),
sightings AS (
    SELECT user_id, seen_at,
           seen_at - lag(seen_at) OVER (PARTITION BY user_id ORDER BY seen_at) AS gap
    FROM (SELECT DISTINCT user_id, seen_at FROM accepted)
),
numbered AS (
    SELECT user_id, seen_at, count(*) FILTER (gap > INTERVAL 6 HOUR)
        OVER (PARTITION BY user_id ORDER BY seen_at) AS session_number
    FROM sightings
)
SELECT user_id, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
       count(DISTINCT seen_at) AS snapshots, count(DISTINCT id) AS broadcasts,
       max(viewer_count) AS peak_viewers
FROM accepted JOIN numbered USING (user_id, seen_at)
GROUP BY user_id, session_number
