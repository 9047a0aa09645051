-- Each game's ten closest games by the Jaccard similarity of their streamers.
WITH plays AS (
    SELECT *, count(*) OVER (PARTITION BY game_id) AS streamers
    FROM (
        SELECT DISTINCT game_id, user_id
        FROM streams_fct
        WHERE user_id IS NOT NULL AND game_id <> ''
    )
),
pairs AS (
    SELECT a.game_id, b.game_id AS related_game_id, count(*) AS shared_streamers,
           a.streamers + b.streamers - count(*) AS either
    FROM plays a JOIN plays b ON a.user_id = b.user_id AND a.game_id <> b.game_id
    GROUP BY a.game_id, b.game_id, a.streamers, b.streamers
    HAVING count(*) >= 2
)
SELECT game_id,
       (row_number() OVER (
           PARTITION BY game_id
           ORDER BY shared_streamers / either DESC, shared_streamers DESC, related_game_id
       ))::INTEGER AS place,
       related_game_id, shared_streamers, shared_streamers / either AS similarity
FROM pairs
QUALIFY place <= 10
