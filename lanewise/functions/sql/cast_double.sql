SELECT date, route_code, duration::DOUBLE AS duration, distance::DOUBLE AS distance
FROM traffic
