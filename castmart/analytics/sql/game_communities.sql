-- Games connected by chains of links; a link shares a fifth of its two games' streamers.
WITH RECURSIVE plays AS (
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
),
reachable AS (
    SELECT game_id, game_id AS other FROM plays
    UNION
    SELECT r.game_id, p.related_game_id
    FROM reachable r JOIN pairs p ON p.game_id = r.other AND 5 * shared_streamers >= either
),
members AS (
    SELECT * FROM plays
    JOIN (SELECT game_id, min(other) AS community_id FROM reachable GROUP BY game_id)
        USING (game_id)
)
SELECT DISTINCT game_id, streamers, community_id,
       count(DISTINCT game_id) OVER (PARTITION BY community_id) AS community_games,
       count(DISTINCT user_id) OVER (PARTITION BY community_id) AS community_streamers
FROM members
