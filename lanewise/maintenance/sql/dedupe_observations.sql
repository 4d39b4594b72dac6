SELECT date, strftime(time, '%H:%M:%S') AS time, route_code, duration, distance, count(*) AS copies
FROM traffic
GROUP BY ALL
