SELECT date, route_code, label_full AS route_name,
       round(sum(distance) * 1000000 / count(distance)) / 1000000 AS avg_distance
FROM traffic LEFT JOIN routes USING (route_code)
GROUP BY ALL
