SELECT route_code, date + strftime(time, '%H:%M:%S')::TIME AS observed_at,
       count(*) AS readings, min(duration) AS min_duration, max(duration) AS max_duration
FROM traffic
WHERE date IS NOT NULL AND time IS NOT NULL AND route_code IS NOT NULL AND duration IS NOT NULL
GROUP BY ALL
HAVING min_duration < max_duration
