WITH readings AS (
    SELECT date, route_code, duration, distance FROM traffic
    UNION ALL
    SELECT date, route_code, duration, distance FROM typed_feed WHERE date IS NOT NULL
)
SELECT date, route_code, label_full AS route_name, count(*) AS total_records,
       avg(duration) AS avg_duration, min(duration) AS min_duration, max(duration) AS max_duration,
       round(sum(distance) * 1000000 / count(distance)) / 1000000 AS avg_distance
FROM readings LEFT JOIN routes USING (route_code)
GROUP BY ALL
