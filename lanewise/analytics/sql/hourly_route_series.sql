WITH hours AS (
    SELECT route_code, date + to_hours(hour(time)) AS hour_start, count(*) AS readings, avg(duration) AS duration
    FROM traffic
    WHERE date IS NOT NULL AND time IS NOT NULL AND route_code IS NOT NULL AND duration > 0
    GROUP BY ALL
), gaps AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER by_hour) AS gap,
           lead(duration) OVER by_hour AS next_duration
    FROM hours
    WINDOW by_hour AS (PARTITION BY route_code ORDER BY hour_start)
)
SELECT * FROM hours
UNION ALL
SELECT route_code, hour_start + to_hours(step), 0, (duration * (gap - step) + next_duration * step) / gap
FROM (SELECT *, unnest(range(1, gap)) AS step FROM gaps WHERE gap <= 6)
