-- How far each game's audience depends on a few streamers.
WITH observed AS (
    SELECT DISTINCT * FROM streams_fct WHERE stream_id IS NOT NULL
),
weights AS (
    SELECT game_id, user_id, sum(viewer_count) AS weight
    FROM observed
    WHERE user_id IS NOT NULL AND game_id <> '' AND viewer_count >= 0
    GROUP BY game_id, user_id
),
ranked AS (
    SELECT *, row_number() OVER heaviest AS place, sum(weight) OVER heaviest AS running,
           sum(weight) OVER game AS whole, count(*) OVER game AS n
    FROM weights
    WINDOW game AS (PARTITION BY game_id),
           heaviest AS (PARTITION BY game_id ORDER BY weight DESC, user_id)
)
SELECT game_id, n AS streamers, arg_min(user_id, place) AS top_user_id,
       max(weight) / whole AS top_share,
       min(place) FILTER (2 * running >= whole) AS streamers_for_half,
       sum((n + 1 - 2 * place) * weight) / (n * whole) AS gini
FROM ranked
WHERE whole > 0
GROUP BY game_id, n, whole
