SELECT day AS batch_date, count(*) AS feed_rows, count(*) FILTER (late) AS late_rows,
       late_rows / feed_rows AS late_share,
       count(DISTINCT route_code) FILTER (late) AS late_routes,
       (max(arrived_at::DATE - day) FILTER (late))::INTEGER AS max_days_late
FROM (SELECT *, arrived_at >= day + INTERVAL 26 HOUR AS late FROM dated_feed WHERE day IS NOT NULL)
GROUP BY day
