WITH rated AS (
    SELECT *, duration / avg(duration) OVER (PARTITION BY route_code, hour(time)) AS ratio
    FROM traffic
    WHERE time IS NOT NULL AND route_code IS NOT NULL AND duration > 0
)
SELECT nullif(translate(trim(rsi_flag, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS flag,
       count(*) AS readings, count(DISTINCT route_code) AS routes, avg(ratio) AS avg_ratio
FROM rated
GROUP BY ALL
