WITH quartiles AS (
    SELECT *, count(*) OVER peers AS readings,
           quantile_cont(duration, 0.25) OVER peers AS q1, quantile_cont(duration, 0.75) OVER peers AS q3
    FROM traffic
    WHERE time IS NOT NULL AND route_code IS NOT NULL AND duration IS NOT NULL
    WINDOW peers AS (PARTITION BY route_code, hour(time))
)
SELECT date, strftime(time, '%H:%M:%S') AS time, route_code, duration,
       q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
FROM quartiles
WHERE readings >= 8 AND (duration < lower_fence OR duration > upper_fence)
