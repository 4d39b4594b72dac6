WITH stored AS (
    SELECT date, strftime(time, '%H:%M:%S') AS time, route_code, duration FROM traffic
), winners AS (
    SELECT date, time, route_code, duration
    FROM typed_feed
    WHERE date IS NOT NULL AND time IS NOT NULL AND route_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date, time, route_code ORDER BY arrived_at DESC, line_id DESC) = 1
), corrected AS (
    FROM stored ANTI JOIN winners USING (date, time, route_code) UNION ALL FROM winners
)
SELECT route_code, label_full AS route_name, time[:2]::INTEGER AS hour_of_day, count(*) AS total_records,
       avg(duration) AS avg_duration, min(duration) AS min_duration, max(duration) AS max_duration
FROM corrected LEFT JOIN routes USING (route_code)
GROUP BY ALL
