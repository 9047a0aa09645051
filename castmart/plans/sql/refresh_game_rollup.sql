-- The summary per game and day, from raw rows on aligned raw days and from the facts on others.
WITH kept_streams AS (
    SELECT * FROM raw_streams
    QUALIFY arrival = min(arrival) OVER (PARTITION BY process_date, id, snapshot_datetime)
),
daily_facts AS (
    SELECT * FROM kept_streams
    QUALIFY bool_and(split_part(snapshot_datetime, '_', 1) = process_date)
        OVER (PARTITION BY process_date)
),
observed AS (
    SELECT snapshot_date, game_id, user_id, viewer_count, false AS refreshed
    FROM (SELECT DISTINCT * FROM streams_fct)
    WHERE snapshot_date NOT IN (SELECT process_date::BIGINT FROM daily_facts)
    UNION ALL
    SELECT process_date::BIGINT, game_id, user_id, viewer_count, true FROM daily_facts
)
SELECT snapshot_date, game_id, count(*) AS observations, count(DISTINCT user_id) AS streamers,
       coalesce(sum(viewer_count), 0)::BIGINT AS viewers, refreshed
FROM observed
GROUP BY snapshot_date, game_id, refreshed
