SELECT date, strftime(time, '%H:%M:%S') AS time, route_code, hour(traffic.time)::INTEGER AS hour_of_day
FROM traffic
