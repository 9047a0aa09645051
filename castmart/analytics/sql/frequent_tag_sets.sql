-- Sets of two or more tags that at least 2 broadcasts, and 1 in 200, carry together.
WITH RECURSIVE baskets AS (
    SELECT stream_id, arg_max(tags, snapshot_datetime) FILTER (tags IS NOT NULL) AS tags,
           count(*) OVER () AS n
    FROM streams_fct
    WHERE stream_id IS NOT NULL
    GROUP BY stream_id
),
items AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS carriers
    FROM (SELECT DISTINCT stream_id, n, lower(trim(unnest(tags), ' ')) AS tag FROM baskets)
    WHERE tag <> ''
    QUALIFY carriers >= 2 AND 200 * carriers >= n
),
subsets AS (
    SELECT stream_id, n, [tag] AS members, carriers / n AS by_chance FROM items
    UNION ALL
    SELECT s.stream_id, s.n, list_append(members, tag), by_chance * carriers / s.n
    FROM subsets s JOIN items i ON i.stream_id = s.stream_id AND i.tag > members[-1]
)
SELECT array_to_string(members, '|') AS tags_text, len(members)::INTEGER AS set_size,
       count(*) AS broadcasts, count(*) / n AS support, count(*) / n / max(by_chance) AS lift
FROM subsets
WHERE len(members) > 1
GROUP BY members, n
HAVING count(*) >= 2 AND 200 * count(*) >= n
