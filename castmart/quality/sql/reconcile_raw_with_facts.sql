-- Per snapshot, how the first raw listings and the stored facts match.
WITH listed AS (
    SELECT id, strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ') AS seen_at,
           user_id, game_id, viewer_count, title
    FROM raw_streams
    QUALIFY arrival = min(arrival) OVER (PARTITION BY id, snapshot_datetime)
),
loaded AS (
    SELECT stream_id, snapshot_datetime, user_id, game_id, viewer_count, title, count(*) AS copies
    FROM streams_fct
    GROUP BY ALL
),
compared AS (
    SELECT coalesce(r.seen_at, f.snapshot_datetime) AS snapshot_datetime, f.copies,
           CASE WHEN f.copies IS NULL THEN 'raw'
                WHEN r.seen_at IS NULL THEN 'fact'
                WHEN r.user_id IS DISTINCT FROM f.user_id OR r.game_id IS DISTINCT FROM f.game_id
                     OR r.viewer_count IS DISTINCT FROM f.viewer_count
                     OR r.title IS DISTINCT FROM f.title THEN 'differing'
                ELSE 'equal' END AS outcome
    FROM listed r
    FULL JOIN loaded f ON r.id IS NOT DISTINCT FROM f.stream_id AND r.seen_at = f.snapshot_datetime
)
SELECT snapshot_datetime,
       count(*) FILTER (outcome = 'equal') AS equal_rows,
       count(*) FILTER (outcome = 'differing') AS differing_rows,
       count(*) FILTER (outcome = 'raw') AS only_raw,
       count(*) FILTER (outcome = 'fact') AS only_fact,
       coalesce(sum(copies - 1), 0)::BIGINT AS surplus_copies
FROM compared
GROUP BY snapshot_datetime
