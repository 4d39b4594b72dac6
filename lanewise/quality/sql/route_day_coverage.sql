WITH expected AS (
    SELECT route_code, unnest((SELECT list(DISTINCT date) FROM traffic WHERE date IS NOT NULL)) AS date
    FROM route_details
)
SELECT route_code, date, count(traffic.date) AS readings, count(*) FILTER (duration > 0) AS usable_readings,
       (count(DISTINCT hour(time)) FILTER (duration > 0))::INTEGER AS hours_covered
FROM expected LEFT JOIN traffic USING (route_code, date)
GROUP BY ALL
