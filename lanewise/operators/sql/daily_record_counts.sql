SELECT date, route_code, label_full AS route_name, count(*) AS total_records
FROM traffic LEFT JOIN routes USING (route_code)
GROUP BY ALL
