SELECT date, strftime(time, '%H:%M:%S') AS time, route_code, label_full AS route_name, duration, distance
FROM traffic LEFT JOIN routes USING (route_code)
