-- Per day, the rows before and after every distinct row is reduced to one copy.
WITH counted AS (
    SELECT *, count(*) AS copies FROM streams_fct GROUP BY ALL
)
SELECT snapshot_date, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       max(copies) AS max_copies, coalesce(sum(viewer_count), 0)::BIGINT AS viewers_after,
       max(copies) > 1 AS rewritten
FROM counted
GROUP BY snapshot_date
