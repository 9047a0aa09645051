-- The audience by language, mature flag, weekday and time slot, with every subtotal.
WITH observed AS (
    SELECT DISTINCT * FROM streams_fct WHERE stream_id IS NOT NULL
),
described AS (
    SELECT nullif(lower(language), '') AS language, is_mature,
           isodow(snapshot_datetime)::INTEGER AS iso_weekday,
           (hour(snapshot_datetime) // 4 * 4)::INTEGER AS slot_hour, user_id, viewer_count
    FROM observed
)
SELECT grouping(language, is_mature, iso_weekday, slot_hour)::INTEGER AS totalled,
       language, is_mature, iso_weekday, slot_hour,
       count(*) AS observations, count(DISTINCT user_id) AS streamers,
       4 * coalesce(sum(viewer_count), 0)::BIGINT AS viewer_hours
FROM described
GROUP BY CUBE (language, is_mature, iso_weekday, slot_hour)
HAVING count(*) > 0
