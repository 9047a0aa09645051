-- Each game's average concurrent viewers in a week and in the week before.
WITH observed AS (
    SELECT DISTINCT * FROM streams_fct WHERE stream_id IS NOT NULL
),
dated AS (
    SELECT *, date_trunc('week', snapshot_datetime)::DATE AS monday FROM observed
),
weeks AS (
    SELECT monday, count(DISTINCT snapshot_datetime) AS snapshots FROM dated GROUP BY monday
),
compared AS (
    SELECT w.monday AS week_start, game_id,
           coalesce(sum(viewer_count) FILTER (d.monday = w.monday), 0) / max(w.snapshots)
               AS avg_viewers,
           coalesce(sum(viewer_count) FILTER (d.monday = p.monday), 0) / max(p.snapshots)
               AS previous_avg_viewers,
           CASE WHEN min(d.monday) = w.monday THEN 'new'
                WHEN max(d.monday) < w.monday THEN 'gone' ELSE 'both' END AS presence
    FROM weeks w
    JOIN weeks p ON p.monday = w.monday - 7
    JOIN dated d ON d.monday IN (w.monday, p.monday)
    WHERE game_id <> ''
    GROUP BY w.monday, game_id
)
SELECT week_start, game_id, avg_viewers, previous_avg_viewers,
       avg_viewers / nullif(previous_avg_viewers, 0) AS growth_ratio, presence
FROM compared
