-- Per entity and day, the rows that landed after the scheduled load and those a backfill would
-- keep.
WITH listed AS (
    SELECT *, landed_at >= strptime(process_date, '%Y%m%d') + INTERVAL 2 DAY AS late
    FROM (
        SELECT 'games' AS entity, process_date, id, '' AS slot, snapshot_datetime, arrival,
               file_name, landed_at
        FROM raw_games
        UNION ALL
        SELECT 'streams', process_date, id, snapshot_datetime, snapshot_datetime, arrival,
               file_name, landed_at
        FROM raw_streams
    )
),
marked AS (
    SELECT *, row_number() OVER (rivals ORDER BY snapshot_datetime DESC, arrival) = 1 AS kept,
           bool_and(late) OVER rivals AS all_late
    FROM listed
    WINDOW rivals AS (PARTITION BY entity, process_date, id, slot)
)
SELECT entity, process_date,
       count(DISTINCT file_name) FILTER (late) AS late_files,
       count(*) FILTER (late) AS late_rows,
       count(*) FILTER (late AND kept AND all_late) AS added_rows,
       count(*) FILTER (late AND kept AND NOT all_late) AS replaced_rows,
       bool_or(late AND kept) AS needs_backfill
FROM marked
GROUP BY entity, process_date
