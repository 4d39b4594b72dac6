WITH periods AS (
    SELECT 'week' AS grain, date_trunc('week', date)::DATE AS period_start, * FROM traffic WHERE date IS NOT NULL
    UNION ALL
    SELECT 'month', date_trunc('month', date)::DATE, * FROM traffic WHERE date IS NOT NULL
    UNION ALL
    SELECT 'all', NULL, * FROM traffic
)
SELECT grain, CASE WHEN grouping(route_code) = 0 THEN 'route' ELSE 'network' END AS scope, period_start, route_code,
       count(DISTINCT date)::INTEGER AS days_observed, count(*) AS total_records,
       avg(duration) AS avg_duration, min(duration) AS min_duration, max(duration) AS max_duration
FROM periods
GROUP BY grain, period_start, ROLLUP (route_code)
