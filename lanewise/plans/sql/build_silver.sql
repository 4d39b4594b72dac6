SELECT date, strftime(time, '%H:%M:%S') AS time, route_code, duration, distance
FROM traffic
WHERE NOT EXISTS (FROM traffic WHERE length(route_code) > 100)
  AND NOT EXISTS (
      FROM routes
      WHERE length(route_code) > 100 OR length(label_full) > 500 OR length(label_short) > 200
         OR length(map_link) > 1000 OR length(accuweather_station) > 500
  )
