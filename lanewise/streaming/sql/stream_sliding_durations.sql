WITH windows AS (
    SELECT route_code, duration, date + to_hours(hour(time) - unnest([0, 1])) AS window_start
    FROM traffic
    WHERE date IS NOT NULL AND time IS NOT NULL AND route_code IS NOT NULL
)
SELECT route_code, window_start, count(*) AS total_records,
       avg(duration) AS avg_duration, min(duration) AS min_duration, max(duration) AS max_duration
FROM windows
GROUP BY ALL
