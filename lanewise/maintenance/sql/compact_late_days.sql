SELECT date, count(*) AS row_count, count(route_code) AS coded_rows,
       sum(duration)::BIGINT AS duration_sum, sum(distance)::DECIMAL(20, 2) AS distance_sum
FROM (
    SELECT date, route_code, duration, distance FROM traffic
    UNION ALL
    SELECT date, route_code, duration, distance FROM typed_feed WHERE date IS NOT NULL
)
GROUP BY date
