-- The facts of a warehouse built from extractor output alone, with their dimensions.
WITH runs AS (
    SELECT run_id, strftime(finished_at, '%Y%m%d_T%H%M%SZ') AS snapshot_datetime,
           strftime(finished_at, '%Y%m%d') AS process_date
    FROM extract_runs
    WHERE finished_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_datetime ORDER BY finished_at DESC, run_id DESC) = 1
),
kept_games AS (
    SELECT * FROM extract_games JOIN runs USING (run_id)
    QUALIFY row_number() OVER (
        PARTITION BY process_date, id ORDER BY snapshot_datetime DESC, arrival) = 1
),
kept_streams AS (
    SELECT * FROM extract_streams JOIN runs USING (run_id)
    QUALIFY arrival = min(arrival) OVER (PARTITION BY process_date, id, snapshot_datetime)
),
daily_streamers AS (
    SELECT * FROM kept_streams
    QUALIFY row_number() OVER (
        PARTITION BY process_date, user_id ORDER BY snapshot_datetime DESC, arrival) = 1
),
games AS (
    SELECT game_id,
           arg_max(name, turn) FILTER (name IS NOT NULL) AS name,
           arg_max(box_art_url, turn) FILTER (box_art_url IS NOT NULL) AS box_art_url,
           arg_max(last_updated_date, turn) AS last_updated_date
    FROM (
        SELECT id AS game_id, name, box_art_url,
               process_date AS last_updated_date, process_date AS turn FROM kept_games
    )
    GROUP BY game_id
),
streamers AS (
    SELECT user_id,
           arg_max(user_login, turn) FILTER (user_login IS NOT NULL) AS user_login,
           arg_max(user_name, turn) FILTER (user_name IS NOT NULL) AS user_name,
           arg_max(last_updated_date, turn) AS last_updated_date
    FROM (
        SELECT user_id, user_login, user_name,
               process_date AS last_updated_date, process_date AS turn FROM daily_streamers
    )
    GROUP BY user_id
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
loadable AS (
    SELECT * FROM timed QUALIFY NOT bool_or(malformed) OVER (PARTITION BY process_date)
)
SELECT f.id AS stream_id, f.snapshot_time AS snapshot_datetime, f.user_id, f.game_id,
       f.viewer_count, s.user_name, g.name AS game_name,
       s.last_updated_date AS streamer_updated, g.last_updated_date AS game_updated
FROM loadable f
LEFT JOIN streamers s ON f.user_id = s.user_id
LEFT JOIN games g ON f.game_id = g.game_id
