SELECT DISTINCT route_code, date,
       avg(duration) OVER (PARTITION BY route_code, date) AS day_avg,
       avg(duration) OVER (by_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS week_avg,
       avg(duration) OVER (by_date RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING)
           AS previous_week_avg,
       week_avg / previous_week_avg AS week_ratio
FROM traffic
WHERE date IS NOT NULL AND route_code IS NOT NULL AND duration > 0
WINDOW by_date AS (PARTITION BY route_code ORDER BY date)
