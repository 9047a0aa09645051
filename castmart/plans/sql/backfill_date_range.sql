-- All rows of the star schema after a backfill of the 18 days from 20240219 to 20240307, which
-- loads all of them or none.
WITH kept_games AS (
    SELECT * FROM raw_games
    WHERE process_date BETWEEN '20240219' AND '20240307'
    QUALIFY row_number() OVER (
        PARTITION BY process_date, id ORDER BY snapshot_datetime DESC, arrival) = 1
),
kept_streams AS (
    SELECT * FROM raw_streams
    WHERE process_date BETWEEN '20240219' AND '20240307'
    QUALIFY arrival = min(arrival) OVER (PARTITION BY process_date, id, snapshot_datetime)
),
timed AS (
    SELECT *,
           strptime(snapshot_datetime, '%Y%m%d_T%H%M%SZ') AS snapshot_time,
           try_cast(regexp_extract(started_at,
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?)'
               || '(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?$', 1) AS TIMESTAMP) AS start_time,
           coalesce(started_at, '') <> '' AND start_time IS NULL AS malformed
    FROM kept_streams
),
verdicts AS (
    SELECT count(DISTINCT process_date) = 18
           AND bool_and(split_part(snapshot_datetime, '_', 1) = process_date) AS passes
    FROM kept_games
    UNION ALL
    SELECT count(DISTINCT process_date) = 18
           AND bool_and(split_part(snapshot_datetime, '_', 1) = process_date AND NOT malformed)
    FROM timed
),
daily_games AS (
    SELECT * FROM kept_games WHERE (SELECT bool_and(passes) FROM verdicts)
),
loadable AS (
    SELECT * FROM timed WHERE (SELECT bool_and(passes) FROM verdicts)
),
daily_streamers AS (
    SELECT * FROM loadable
    QUALIFY row_number() OVER (
        PARTITION BY process_date, user_id ORDER BY snapshot_datetime DESC, arrival) = 1
),
games AS (
    SELECT game_id,
           arg_max(name, turn) FILTER (name IS NOT NULL) AS name,
           arg_max(box_art_url, turn) FILTER (box_art_url IS NOT NULL) AS box_art_url,
           arg_max(last_updated_date, turn) AS last_updated_date
    FROM (
        SELECT game_id, name, box_art_url, last_updated_date, '' AS turn FROM games_dim
        UNION ALL
        SELECT id, name, box_art_url, process_date, process_date FROM daily_games
    )
    GROUP BY game_id
),
streamers AS (
    SELECT user_id,
           arg_max(user_login, turn) FILTER (user_login IS NOT NULL) AS user_login,
           arg_max(user_name, turn) FILTER (user_name IS NOT NULL) AS user_name,
           arg_max(last_updated_date, turn) AS last_updated_date
    FROM (
        SELECT user_id, user_login, user_name, last_updated_date, '' AS turn FROM streamers_dim
        UNION ALL
        SELECT user_id, user_login, user_name, process_date, process_date FROM daily_streamers
    )
    GROUP BY user_id
),
facts AS (
    SELECT stream_id, title, snapshot_date, snapshot_datetime, viewer_count FROM streams_fct
    WHERE snapshot_date NOT IN (SELECT process_date::BIGINT FROM loadable)
    UNION ALL
    SELECT id, title, process_date::BIGINT, snapshot_time, viewer_count FROM loadable
)
SELECT 'streams_fct' AS table_name, stream_id AS id, title AS label,
       snapshot_date::VARCHAR AS row_day, snapshot_datetime, viewer_count
FROM facts
UNION ALL
SELECT 'games_dim', game_id, name, last_updated_date, NULL, NULL FROM games
UNION ALL
SELECT 'streamers_dim', user_id, user_name, last_updated_date, NULL, NULL FROM streamers
