WITH named AS (
    SELECT date, route_code, label_full, hour(time) AS hour FROM traffic LEFT JOIN routes USING (route_code)
), counts(table_name, row_count, readings) AS (
    SELECT unnest(['bronze.traffic', 'silver.traffic']), count(*), count(*) FROM traffic
    UNION ALL
    SELECT unnest(['bronze.routes', 'silver.routes']), count(*), NULL FROM routes
    UNION ALL
    SELECT 'gold.daily_route_summary', count(DISTINCT (date, route_code, label_full)), count(*) FROM named
    UNION ALL
    SELECT 'gold.hourly_traffic_summary', count(DISTINCT (route_code, label_full, hour)), count(*) FROM named
)
SELECT *, readings - (SELECT count(*) FROM traffic) AS surplus
FROM counts
