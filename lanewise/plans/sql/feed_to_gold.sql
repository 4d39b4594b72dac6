SELECT date, route_code, nullif(label_full, '') AS route_name, count(*) AS total_records,
       avg(duration) AS avg_duration, min(duration) AS min_duration, max(duration) AS max_duration,
       round(sum(distance) * 1000000 / count(distance)) / 1000000 AS avg_distance
FROM typed_feed LEFT JOIN routes USING (route_code)
WHERE date IS NOT NULL
GROUP BY ALL
