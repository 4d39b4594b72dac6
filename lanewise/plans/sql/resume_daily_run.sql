WITH readings AS (
    SELECT route_code, time::TIME AS time, duration FROM traffic
    UNION ALL
    SELECT route_code, time::TIME, duration FROM typed_feed WHERE date = DATE '2024-01-15'
)
SELECT route_code, label_full AS route_name, hour(time)::INTEGER AS hour_of_day, count(*) AS total_records,
       avg(duration) AS avg_duration, min(duration) AS min_duration, max(duration) AS max_duration
FROM readings LEFT JOIN routes USING (route_code)
GROUP BY ALL
