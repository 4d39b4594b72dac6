WITH named AS (
    SELECT date, route_code, label_full AS route_name, hour(time)::INTEGER AS hour_of_day, duration, distance
    FROM traffic LEFT JOIN routes USING (route_code)
)
SELECT CASE WHEN grouping(date) = 0 THEN 'daily' ELSE 'hourly' END AS summary,
       date, route_code, route_name, hour_of_day, count(*) AS total_records,
       avg(duration) AS avg_duration, min(duration) AS min_duration, max(duration) AS max_duration,
       CASE WHEN grouping(date) = 0 THEN round(sum(distance) * 1000000 / count(distance)) / 1000000 END AS avg_distance
FROM named
WHERE NOT EXISTS (FROM named WHERE length(route_code) > 100 OR length(route_name) > 500)
GROUP BY GROUPING SETS ((date, route_code, route_name), (route_code, route_name, hour_of_day))
