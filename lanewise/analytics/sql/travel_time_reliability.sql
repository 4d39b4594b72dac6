SELECT route_code, count(*) AS readings, quantile_cont(duration, 0.1) AS free_flow,
       quantile_cont(duration, 0.5) AS median_duration, quantile_cont(duration, 0.95) AS p95_duration,
       p95_duration / free_flow AS planning_index
FROM traffic
WHERE route_code IS NOT NULL AND duration > 0
GROUP BY route_code
