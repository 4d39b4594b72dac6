SELECT route_code, label_full AS route_name, hour(time)::INTEGER AS hour_of_day, count(*) AS total_records,
       avg(duration) AS avg_duration, min(duration) AS min_duration, max(duration) AS max_duration
FROM traffic LEFT JOIN routes USING (route_code)
GROUP BY ALL
