SELECT date, route_code, label_full AS route_name, avg(duration) AS avg_duration
FROM traffic LEFT JOIN routes USING (route_code)
GROUP BY ALL
