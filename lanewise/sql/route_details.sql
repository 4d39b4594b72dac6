-- One name and one weather station per listed code.
SELECT route_code, min(label_full) AS route_name, min(accuweather_station) AS station
FROM routes
WHERE route_code IS NOT NULL
GROUP BY route_code
