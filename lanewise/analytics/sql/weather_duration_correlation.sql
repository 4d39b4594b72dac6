SELECT route_code, measure, count(*) AS readings,
       CASE WHEN min(value) < max(value) AND min(duration) < max(duration)
            THEN corr(duration, value) END AS correlation,
       CASE WHEN min(value) < max(value) THEN regr_slope(duration, value) END AS slope
FROM traffic UNPIVOT (value FOR measure IN (temp, realfeel, humidity, aqi))
WHERE route_code IS NOT NULL AND duration > 0
GROUP BY route_code, measure
