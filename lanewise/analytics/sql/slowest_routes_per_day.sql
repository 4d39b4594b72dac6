WITH days AS (
    SELECT date, route_code, count(*) AS readings, sum(duration) * 100 / (sum(distance) * 100)::BIGINT AS minutes_per_km
    FROM traffic
    WHERE date IS NOT NULL AND route_code IS NOT NULL AND duration > 0 AND distance > 0
    GROUP BY ALL
)
SELECT date, row_number() OVER (PARTITION BY date ORDER BY minutes_per_km DESC, route_code)::INTEGER AS position,
       route_code, route_name, readings, minutes_per_km
FROM days LEFT JOIN route_details USING (route_code)
QUALIFY position <= 10
