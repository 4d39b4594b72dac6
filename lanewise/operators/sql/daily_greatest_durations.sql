SELECT date, route_code, label_full AS route_name, max(duration) AS max_duration
FROM traffic LEFT JOIN routes USING (route_code)
GROUP BY ALL
