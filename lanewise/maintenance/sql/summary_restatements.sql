WITH readings AS (
    SELECT date, route_code, duration, true AS known FROM traffic
    UNION ALL
    SELECT date, route_code, duration, false FROM typed_feed WHERE date IN (SELECT date FROM traffic)
)
SELECT date, route_code, label_full AS route_name,
       count(*) FILTER (known) AS records_before, count(*) AS records_after,
       avg(duration) FILTER (known) AS avg_duration_before, avg(duration) AS avg_duration_after
FROM readings LEFT JOIN routes USING (route_code)
GROUP BY ALL
HAVING records_after > records_before
