WITH readings AS (
    SELECT *, quantile_cont(duration, 0.1) OVER (PARTITION BY route_code) AS free_flow
    FROM traffic
    WHERE date IS NOT NULL AND time IS NOT NULL AND route_code IS NOT NULL AND duration > 0
), ratios AS (
    SELECT route_code, date, hour(time)::INTEGER AS hour_of_day,
           count(*) AS readings, avg(duration / free_flow) AS ratio
    FROM readings
    GROUP BY ALL
)
SELECT date, hour_of_day, count(*) AS routes, sum(readings)::BIGINT AS readings, avg(ratio) AS congestion_index
FROM ratios
GROUP BY ALL
