WITH edits AS (
    SELECT * FROM route_edits
    QUALIFY edit_id = max(edit_id) OVER (PARTITION BY route_code, changed_at)
), readings AS (
    SELECT *, date + coalesce(date_trunc('second', time)::TIME, TIME '00:00:00') AS moment
    FROM traffic
    WHERE date IS NOT NULL
)
SELECT date, readings.route_code,
       CASE WHEN edit_id IS NULL THEN listed.route_name WHEN NOT deleted THEN label_full END AS route_name,
       count(*) AS total_records,
       avg(duration) AS avg_duration, min(duration) AS min_duration, max(duration) AS max_duration,
       round(sum(distance) * 1000000 / count(distance)) / 1000000 AS avg_distance
FROM readings
ASOF LEFT JOIN edits ON readings.route_code = edits.route_code AND moment >= changed_at
LEFT JOIN route_details AS listed ON readings.route_code = listed.route_code
GROUP BY ALL
