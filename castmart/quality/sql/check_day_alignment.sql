-- The stamp days in each day's raw rows, and whether the kept rows all carry that day.
WITH marked AS (
    SELECT 'games' AS entity, process_date, snapshot_datetime, row_number() OVER (
        PARTITION BY process_date, id ORDER BY snapshot_datetime DESC) = 1 AS kept
    FROM raw_games
    UNION ALL
    SELECT 'streams', process_date, snapshot_datetime, row_number() OVER (
        PARTITION BY process_date, id, snapshot_datetime) = 1
    FROM raw_streams
),
counted AS (
    SELECT entity, process_date, split_part(snapshot_datetime, '_', 1) AS snapshot_date,
           count(*) AS raw_rows, count(*) FILTER (kept) AS kept_rows
    FROM marked
    GROUP BY ALL
)
SELECT *, bool_and(kept_rows = 0 OR snapshot_date = process_date)
    OVER (PARTITION BY entity, process_date) AS day_passes
FROM counted
