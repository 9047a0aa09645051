-- The rows of all six tables by day after each of the five stages. A row is there from stage
-- `first_stage` to stage `last_stage`.
WITH kept_streams AS (
    SELECT * FROM raw_streams
    QUALIFY arrival = min(arrival) OVER (PARTITION BY process_date, id, snapshot_datetime)
        AND bool_and(split_part(snapshot_datetime, '_', 1) = process_date)
            OVER (PARTITION BY process_date)
),
typed AS (
    SELECT * FROM kept_streams
    QUALIFY bool_and(coalesce(started_at, '') = '' OR try_cast(regexp_extract(started_at,
        '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.\d{1,9})?'
        || '(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?$', 1) AS TIMESTAMP) IS NOT NULL)
        OVER (PARTITION BY process_date)
),
games AS (
    SELECT process_date, id FROM raw_games
    GROUP BY process_date, id
    QUALIFY bool_and(split_part(max(snapshot_datetime), '_', 1) = process_date)
        OVER (PARTITION BY process_date)
),
streamers AS (SELECT DISTINCT process_date, user_id FROM kept_streams),
lives (table_name, row_day, viewer_count, first_stage, last_stage) AS (
    SELECT 'daily_facts', process_date, viewer_count, 1, 5 FROM kept_streams
    UNION ALL SELECT 'daily_streamers', process_date, 0, 1, 5 FROM streamers
    UNION ALL SELECT 'streams_fct', snapshot_date::VARCHAR, viewer_count, 1, 5 FROM streams_fct
    UNION ALL SELECT 'streams_fct', process_date, viewer_count, 2, 5 FROM typed
    UNION ALL SELECT 'daily_games', process_date, 0, 3, 5 FROM games
    UNION ALL SELECT 'games_dim', max(process_date), 0, 4, 5 FROM games GROUP BY id
    UNION ALL SELECT 'streamers_dim', max(process_date), 0, 5, 5 FROM streamers GROUP BY user_id
    UNION ALL
    SELECT 'games_dim', last_updated_date, 0, 1,
           if(EXISTS (SELECT 1 FROM games g WHERE g.id IS NOT DISTINCT FROM d.game_id), 3, 5)
    FROM games_dim d
    UNION ALL
    SELECT 'streamers_dim', last_updated_date, 0, 1,
           if(EXISTS (SELECT 1 FROM streamers s WHERE s.user_id IS NOT DISTINCT FROM d.user_id), 4, 5)
    FROM streamers_dim d
)
SELECT stage::INTEGER AS stage, table_name, row_day, count(*) AS row_count,
       coalesce(sum(viewer_count), 0)::BIGINT AS viewers
FROM (SELECT *, unnest(generate_series(first_stage, last_stage)) AS stage FROM lives)
GROUP BY stage, table_name, row_day
