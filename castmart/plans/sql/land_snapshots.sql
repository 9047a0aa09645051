-- The rows of each finished run under its stamp; of runs sharing a stamp, only the last.
WITH runs AS (
    SELECT run_id, strftime(finished_at, '%Y%m%d_T%H%M%SZ') AS snapshot_datetime,
           strftime(finished_at, '%Y%m%d') AS process_date
    FROM extract_runs
    WHERE finished_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_datetime ORDER BY finished_at DESC, run_id DESC) = 1
)
SELECT 'games' AS entity, arrival, snapshot_datetime, process_date, id, name AS label,
       NULL::BIGINT AS viewer_count
FROM extract_games JOIN runs USING (run_id)
UNION ALL
SELECT 'streams', arrival, snapshot_datetime, process_date, id, title, viewer_count
FROM extract_streams JOIN runs USING (run_id)
