SELECT route_code, isodow(date)::INTEGER AS weekday, hour(time)::INTEGER AS hour_of_day,
       count(*) AS readings, avg(duration) AS avg_duration,
       60 * sum(distance) FILTER (distance > 0) / sum(duration) FILTER (distance > 0) AS speed_kmh
FROM traffic
WHERE date IS NOT NULL AND time IS NOT NULL AND route_code IS NOT NULL AND duration > 0
GROUP BY ALL
