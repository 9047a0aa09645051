-- Each file's distinct ids against the median of its time slot in the seven days before.
WITH files AS (
    SELECT entity, process_date, file_name, count(DISTINCT id) AS ids,
           strptime(process_date, '%Y%m%d')::DATE AS day,
           regexp_extract(file_name, '_T(\d\d)', 1)::INTEGER // 4 AS slot
    FROM (
        SELECT 'games' AS entity, process_date, file_name, id FROM raw_games
        UNION ALL
        SELECT 'streams', process_date, file_name, id FROM raw_streams
    )
    GROUP BY entity, process_date, file_name
),
compared AS (
    SELECT entity, process_date, file_name, ids, (
        SELECT CASE WHEN count(*) >= 3 THEN median(e.ids) END
        FROM files e
        WHERE e.entity = f.entity AND e.slot = f.slot AND f.day - e.day BETWEEN 1 AND 7
    ) AS usual_ids
    FROM files f
)
SELECT *, ids / nullif(usual_ids, 0) AS share_of_usual,
       coalesce(2 * ids < usual_ids AND usual_ids - ids > 4 * sqrt(usual_ids), false) AS truncated
FROM compared
