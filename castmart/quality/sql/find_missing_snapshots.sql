-- Files, unpaired files and empty four-hour slots per entity and calendar day.
WITH files AS (
    SELECT entity, process_date, file_name, count(*) AS raw_rows,
           regexp_extract(file_name, '\d{8}_T\d{6}Z') AS stamp
    FROM (
        SELECT 'games' AS entity, process_date, file_name FROM raw_games
        UNION ALL
        SELECT 'streams', process_date, file_name FROM raw_streams
    )
    GROUP BY entity, process_date, file_name
),
days AS (
    SELECT entity, process_date, count(*) AS files, sum(raw_rows) AS raw_rows,
           count(*) FILTER (NOT EXISTS (
               SELECT 1 FROM files o WHERE o.stamp = f.stamp AND o.entity <> f.entity
           )) AS unpaired_files,
           list(printf('%02d', substr(stamp, 11, 2)::INTEGER // 4 * 4)) AS slots
    FROM files f
    GROUP BY entity, process_date
),
calendar AS (
    SELECT unnest(['games', 'streams']) AS entity, strftime(day, '%Y%m%d') AS process_date
    FROM (
        SELECT unnest(generate_series(strptime(min(process_date), '%Y%m%d'),
                                      strptime(max(process_date), '%Y%m%d'), INTERVAL 1 DAY)) AS day
        FROM files
    )
)
SELECT entity, process_date, coalesce(files, 0) AS files,
       coalesce(raw_rows, 0)::BIGINT AS raw_rows, coalesce(unpaired_files, 0) AS unpaired_files,
       coalesce(array_to_string([
           slot FOR slot IN ['00', '04', '08', '12', '16', '20']
           IF NOT coalesce(list_contains(slots, slot), false)
       ], ','), '') AS missing_slots,
       days.files IS NULL AS day_missing
FROM calendar LEFT JOIN days USING (entity, process_date)
