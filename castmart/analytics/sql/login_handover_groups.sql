-- Accounts connected by chains of shared logins.
WITH RECURSIVE held AS (
    SELECT *, count(*) OVER (PARTITION BY login) AS holders
    FROM (
        SELECT user_id, lower(user_login) AS login FROM raw_streams
        UNION
        SELECT user_id, lower(user_login) FROM streamers_dim
    )
    WHERE user_id IS NOT NULL AND login <> ''
),
reachable AS (
    SELECT user_id, user_id AS other FROM held
    UNION
    SELECT r.user_id, b.user_id
    FROM reachable r JOIN held a ON a.user_id = r.other JOIN held b ON b.login = a.login
),
grouped AS (
    SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY user_id
)
SELECT user_id, group_id, group_size, count(*) AS logins,
       count(*) FILTER (holders > 1) AS shared_logins
FROM grouped JOIN held USING (user_id)
WHERE group_size > 1
GROUP BY user_id, group_id, group_size
