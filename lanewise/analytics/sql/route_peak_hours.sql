WITH hours AS (
    SELECT route_code, hour(time)::INTEGER AS hour, avg(duration) AS mean
    FROM traffic
    WHERE time IS NOT NULL AND route_code IS NOT NULL AND duration > 0
    GROUP BY ALL
)
SELECT route_code, route_name,
       first(hour ORDER BY mean DESC, hour) AS peak_hour, max(mean) AS peak_duration,
       first(hour ORDER BY mean, hour) AS quiet_hour, min(mean) AS quiet_duration,
       max(mean) / min(mean) AS peak_ratio
FROM hours LEFT JOIN route_details USING (route_code)
GROUP BY ALL
