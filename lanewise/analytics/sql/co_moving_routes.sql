WITH series AS (
    SELECT route_code, station, date, hour(time) AS hour, avg(duration) AS value
    FROM traffic JOIN route_details USING (route_code)
    WHERE date IS NOT NULL AND time IS NOT NULL AND duration > 0
    GROUP BY ALL
)
SELECT a.route_code AS route_a, b.route_code AS route_b, station, count(*) AS shared_hours,
       corr(a.value, b.value) AS correlation
FROM series AS a JOIN series AS b USING (station, date, hour)
WHERE a.route_code < b.route_code
GROUP BY ALL
HAVING shared_hours >= 24 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value) AND correlation >= 0.7
