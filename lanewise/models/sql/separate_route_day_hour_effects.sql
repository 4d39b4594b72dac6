-- Every row carries its three effects; each of thirty steps renews one of them.
WITH RECURSIVE fit(step, route_code, date, hour, y, by_route, by_date, by_hour) AS (
    SELECT 0, route_code, date, hour(time), ln(duration), 0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    FROM traffic
    WHERE date IS NOT NULL AND time IS NOT NULL AND route_code IS NOT NULL AND duration > 0
    UNION ALL
    SELECT step + 1, route_code, date, hour, y,
           CASE WHEN step % 3 = 0 THEN avg(y - by_date - by_hour) OVER (PARTITION BY route_code) ELSE by_route END,
           CASE WHEN step % 3 = 1 THEN avg(y - by_route - by_hour) OVER (PARTITION BY date) ELSE by_date END,
           CASE WHEN step % 3 = 2 THEN avg(y - by_route - by_date) OVER (PARTITION BY hour) ELSE by_hour END
    FROM fit
    WHERE step < 30
), effects AS (
    SELECT unnest(['route', 'date', 'hour']) AS factor,
           unnest([route_code, strftime(date, '%Y-%m-%d'), lpad(hour::VARCHAR, 2, '0')]) AS level,
           unnest([by_route, by_date, by_hour]) AS effect
    FROM fit
    WHERE step = 30
)
SELECT factor, level, count(*) AS readings, exp(any_value(effect)) AS multiplier
FROM effects
GROUP BY ALL
