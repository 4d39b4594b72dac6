SELECT date, strftime(time, '%H:%M:%S') AS time, route_code, duration, distance
FROM traffic
