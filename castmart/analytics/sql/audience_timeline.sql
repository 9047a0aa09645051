-- Live streams, viewers, turnover and the trailing 24-hour mean of every snapshot.
WITH observed AS (
    SELECT DISTINCT * FROM streams_fct WHERE stream_id IS NOT NULL
),
snapshots AS (
    SELECT snapshot_datetime, count(*) AS live_streams,
           coalesce(sum(viewer_count), 0)::BIGINT AS viewers, list(stream_id) AS live,
           lag(list(stream_id)) OVER (ORDER BY snapshot_datetime) AS live_before
    FROM observed
    GROUP BY snapshot_datetime
)
SELECT snapshot_datetime, live_streams, viewers,
       CASE WHEN live_before IS NOT NULL
            THEN len(live) - len(list_intersect(live, live_before)) END AS appeared,
       len(live_before) - len(list_intersect(live, live_before)) AS vanished,
       (SELECT avg(e.viewers) FROM snapshots e
        WHERE e.snapshot_datetime <= s.snapshot_datetime
          AND e.snapshot_datetime > s.snapshot_datetime - INTERVAL 24 HOUR) AS avg_viewers_24h
FROM snapshots s
