SELECT route_code, label_full, label_short, map_link, accuweather_station
FROM routes
